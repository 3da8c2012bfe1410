"""Removal of passages that repeat an earlier document, by a distributed suffix array.

A passage goes if each of its bytes lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Sorting a suffix for every byte would move many times the corpus, so
every string of that length is represented by one of its suffixes: the one whose first ``LEAD``
bytes hash lowest. The choice depends on the string alone, so equal strings choose alike.

1. Leading bytes that occur in one document only cannot lead to a repeat; they are told apart by
   hashes, and their suffixes are dropped.
2. The other suffixes travel with the bytes around them, dealt to ranges of leading bytes. The
   splitters come from a sample of every text. A splitter never parts equal leading bytes, so
   comparing across a boundary cannot find a further match.
3. Each range sorts its strings locally by multikey quicksort, word after word, where only strings
   that are still tied go on, and equal strings learn their smallest document.

Copies within a task are settled there, so a passage shared by very many documents reaches its
range about once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.llm.texts import bound_batches, texts
from chartwise.sources.tables import read_table

LENGTH = 50
LEAD = 20
SPAN = LENGTH - LEAD + 1
MIX = np.uint64(0x9E3779B97F4A7C15)
# Texts are searched in blocks of this many bytes; a place in a block fits 24 bits.
BLOCK = 1 << 22
PLACE = np.uint64((1 << 24) - 1)
# Hashes are dealt by their first 14 bits and compared by the 32 that follow.
BUCKET_BITS, REST_BITS = 14, 32
# One place in this many gives a sample for the splitters.
SAMPLED = 997
# Suffixes sorted at once, and anchors collected before they are dealt out.
SUFFIXES = 40_000
ANCHORS = 1_000_000

NO_ID = (1 << 63) - 1


def words_at(buffer: bytes, offset: int = 0) -> np.ndarray:
    """The eight bytes from every place of ``buffer`` on, as one integer each."""
    return np.ndarray((len(buffer) - 7 - offset,), np.uint64, buffer, offset, (1,))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chosen suffixes of a text: place, first and last string they stand for, hash of
    the leading bytes."""
    found = []
    for base in range(0, len(text) - LENGTH + 1, BLOCK):
        block = text[base:base + BLOCK + LENGTH - 1]
        n = len(block) - LEAD + 1
        mixed = words_at(block)[:n] * MIX
        for offset in (8, LEAD - 8):
            mixed ^= mixed >> np.uint64(29)
            mixed += words_at(block, offset)[:n]
            mixed *= MIX
        mixed ^= mixed >> np.uint64(32)
        least = mixed & ~PLACE | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (SPAN - width)], least[SPAN - width:])
        place = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        lead = mixed[place[first]] * MIX
        lead ^= lead >> np.uint64(31)
        found.append((place[first] + base, first + base, last + base, lead >> np.uint64(64 - BUCKET_BITS - REST_BITS)))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(c) for c in zip(*found))


@F.arrow_udf(T.BinaryType())
def compressed(column: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(text.encode()) for text in texts(column)], pa.binary())


def unpacked(column: pa.Array) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    for value in column:
        yield unpack(value.as_py())


def numbered(docs: DataFrame) -> DataFrame:
    """Rows as ``doc`` (null ids last), ``row`` (tells texts with the same id apart), ``text`` and ``rest``."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.hash("text").alias("row"), "text",
        F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))


def shared_leads(rows: DataFrame) -> DataFrame:
    """``doc`` and ``leads``: hashes of its leading bytes that some other document has, too."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads, docs, held = [], [], 0

        def bundles() -> pa.RecordBatch:
            lead, doc = np.concatenate(leads), np.concatenate(docs)
            bucket = (lead >> np.uint64(REST_BITS)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            base = int(doc.min())
            # Documents read together mostly have ids close to each other, which need few bytes.
            near = (doc[order].astype(np.uint64) - np.uint64(base % 2**64))
            near = near.astype(next(k for k in ("<u2", "<u4", "<u8") if near.max() <= np.iinfo(k).max))
            rest = lead[order].astype("<u4")
            rests, owners = zip(*(
                (rest[a:b].tobytes(), near[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(order)])))
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[order][cuts]), pa.array(rests, pa.binary()), pa.array(owners, pa.binary()),
                 pa.array([base] * len(cuts), pa.int64())], ["bucket", "rests", "docs", "base"])

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), texts(batch["text"])):
                lead = np.unique(anchors(text.encode())[3])
                if len(lead):
                    leads.append(lead)
                    docs.append(np.full(len(lead), doc))
                    held += len(lead)
                if held >= ANCHORS:
                    yield bundles()
                    leads, docs, held = [], [], 0
        if held:
            yield bundles()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def several(rows: list[tuple[int, bytes, bytes, int]]) -> pa.RecordBatch:
            sizes = [len(r) // 4 for _, r, *_ in rows]
            rest = np.frombuffer(b"".join(r for _, r, *_ in rows), "<u4").astype(np.int64)
            doc = np.concatenate([
                np.frombuffer(d, f"<u{len(d) // n}").astype(np.uint64) + np.uint64(base % 2**64)
                for (*_, d, base), n in zip(rows, sizes)]).view(np.int64)
            lead = np.repeat([b << REST_BITS for b, *_ in rows], sizes) + rest
            order = np.lexsort((doc, lead))
            lead, doc = lead[order], doc[order]
            cuts = np.flatnonzero(np.diff(lead, prepend=-1))
            ends = np.append(cuts[1:], len(lead))
            shared = np.repeat(doc[cuts] != doc[ends - 1], ends - cuts)
            return pa.RecordBatch.from_arrays([pa.array(doc[shared]), pa.array(lead[shared])], ["doc", "lead"])

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("bucket", "rests", "docs", "base"))):
                if held >= ANCHORS and row[0] != rows[-1][0]:
                    yield several(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[1]) // 4
        if rows:
            yield several(rows)

    dealt = rows.select("doc", "text").mapInArrow(deal, "bucket int, rests binary, docs binary, base bigint")
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "doc bigint, lead bigint")
    return found.groupBy("doc").agg(F.collect_set("lead").alias("leads"))


def splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Leading words that part the suffixes of all texts in about equal ranges."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for doc, text in zip(batch["doc"].to_pylist(), texts(batch["text"])):
                raw = text.encode()
                if len(raw) >= LENGTH:
                    found.append(words_at(raw)[doc % SAMPLED::SAMPLED])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["lead"])

    sampled = rows.select("doc", "text").mapInArrow(sample, "lead bigint")
    shares = [i / ranges for i in range(1, ranges)]
    return np.array(sampled.agg(F.percentile_approx("lead", shares)).first()[0] or [] if shares else [], np.int64)


SUFFIX = "part int, lead bigint, row int, doc bigint, first bigint, more int, around binary"
REPEAT = "row int, doc bigint, first bigint, last bigint"


def suffixes(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Suffixes with shared leading bytes: ``around`` holds the strings at ``first``
    and the ``more`` places behind it, ``part`` is the range between ``bounds``.

    Strings that were met in a smaller document of the same task are repeats already. A run of
    them takes one row without ``around``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[bytes, int] = {}
        out: list[tuple[np.ndarray, ...]] = []
        strings: list[bytes | None] = []

        def cut_off() -> pa.RecordBatch:
            lead, row, doc, first, more = map(np.concatenate, zip(*out))
            part = np.searchsorted(bounds, lead, "right")
            columns = [part.astype(np.int32), lead, row.astype(np.int32), doc, first, more.astype(np.int32)]
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(strings, pa.binary())], [x.split()[0] for x in SUFFIX.split(", ")])

        for batch in batches:
            for row, doc, text, leads in zip(
                    batch["row"].to_pylist(), batch["doc"].to_pylist(), unpacked(batch["packed"]), batch["leads"]):
                place, first, last, lead = anchors(text)
                known = np.isin(lead.astype(np.int64), leads.values.to_numpy())
                if not known.any():
                    continue
                place, first, last = place[known], first[known], last[known]
                around = [text[a:b] for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
                owner = np.array([met.setdefault(x, doc) for x in around])
                for i in np.flatnonzero(owner > doc).tolist():
                    met[around[i]] = doc
                repeat = owner < doc
                # In this byte order the number repeats bytes of ``around``, which shuffle files compress.
                begin = words_at(text)[place].view(np.int64)
                new = ~repeat
                heads = np.flatnonzero(repeat & np.append(True, new[:-1] | (first[1:] != last[:-1] + 1)))
                tails = np.flatnonzero(repeat & np.append(new[1:] | (first[1:] != last[:-1] + 1), True))
                at = np.concatenate([np.flatnonzero(new), heads])
                end = np.concatenate([last[new], last[tails]])
                out.append((begin[at], np.full(len(at), row), np.full(len(at), doc), first[at], end - first[at]))
                strings += compress(around, new.tolist())
                strings += [None] * len(heads)
                if len(met) > ANCHORS // 4:
                    met.clear()
                if len(strings) >= SUFFIXES:
                    yield cut_off()
                    out, strings = [], []
        if out:
            yield cut_off()

    return rows.mapInArrow(cut, SUFFIX)


def same_strings(buffer: pa.Buffer | bytes, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number for every start; equal exactly for equal strings of ``length`` bytes.

    Multikey quicksort on eight bytes at a time: strings alone in their group are left behind.
    """
    words = words_at(buffer)
    result = np.arange(len(starts))
    group, tied = np.zeros(len(starts), np.int64), result
    for offset in [*range(0, length - 8, 8), length - 8]:
        word = words[starts[tied] + offset]
        order = np.lexsort((word, group)) if offset else np.argsort(word)
        word, group, tied = word[order], group[order], tied[order]
        new = np.append(True, (np.diff(group) != 0) | (word[1:] != word[:-1]))
        several = ~(new & np.append(new[1:], True))
        group, tied = np.cumsum(new)[several], tied[several]
        if not len(tied):
            return result
    head = np.flatnonzero(np.diff(group, prepend=-1))
    result[tied] = np.repeat(tied[head], np.diff(np.append(head, len(tied))))
    return result


def repeated_runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Runs of strings that a smaller document has; ``batches`` hold whole groups of equal leads."""
    whole = pa.concat_batches(batches)
    around = whole["around"]
    lead, row, doc, first, more = (whole[c].to_numpy().astype(np.int64) for c in ("lead", "row", "doc", "first", "more"))
    settled = around.is_null().to_numpy(zero_copy_only=False)

    # Rows with equal bytes are compared once: all but those of the smallest document are repeats.
    same = around.dictionary_encode().indices.fill_null(-1).to_numpy()
    least = np.full(len(doc) + 1, NO_ID)
    np.minimum.at(least, same, np.where(settled, NO_ID, doc))
    settled |= doc > least[same]
    rows = np.flatnonzero(~settled)
    cuts = np.flatnonzero(np.append(True, np.diff(lead[rows]) != 0)) if len(rows) else rows
    sizes = np.diff(np.append(cuts, len(rows)))
    rows = rows[np.repeat(sizes > 1, sizes)]  # a lead on its own repeats nothing

    runs = [(row[settled], doc[settled], first[settled], (first + more)[settled])]
    if len(rows):
        _, places, buffer = around.buffers()
        begin = np.frombuffer(places, np.int32)[around.offset:][rows].astype(np.int64)
        counts = more[rows] + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        step = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        label = same_strings(buffer, begin[owner] + step)
        owner = rows[owner]
        least = np.full(len(owner), NO_ID)
        np.minimum.at(least, label, doc[owner])
        repeat = doc[owner] > least[label]
        edge = np.diff(owner) != 0
        a = np.flatnonzero(repeat & np.append(True, edge | ~repeat[:-1]))
        b = np.flatnonzero(repeat & np.append(edge | ~repeat[1:], True))
        runs.append((row[owner[a]], doc[owner[a]], first[owner[a]] + step[a], first[owner[a]] + step[b]))
    found = [np.concatenate(c) for c in zip(*runs)]
    names = [x.split()[0] for x in REPEAT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])], names)


def find_repeats(found: DataFrame, ranges: int) -> DataFrame:
    """Runs of repeated strings from suffixes that are dealt to ``ranges`` by their ``part``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, held)) >= SUFFIXES:
                going_on = batch["lead"].to_numpy() == held[-1]["lead"][-1].as_py()
                if not going_on.all():
                    end = int(np.argmin(going_on))
                    yield repeated_runs([*held, batch[:end]])
                    held, batch = [], batch[end:]
            if len(batch):
                held.append(batch)
        if held:
            yield repeated_runs(held)

    dealt = found.repartitionById(ranges, "part").drop("part")
    return dealt.sortWithinPartitions("lead").mapInArrow(sort, REPEAT)


def removed_spans(runs: list[dict]) -> list[list[int]]:
    """First byte and end of every stretch that runs of repeated strings cover."""
    spans: list[list[int]] = []
    for first, end in sorted((r["first"], r["last"] + LENGTH) for r in runs):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([first, end])
    return spans


def remaining(packed: pa.Array, runs: pa.Array) -> tuple[list[bytes], pa.Array, pa.Array]:
    """Every text's bytes outside its runs of repeated strings, how many bytes are gone and in how many spans."""
    kept, removed, spans = [], [], []
    for text, found in zip(unpacked(packed), runs):
        gone = removed_spans(found.as_py() or [])
        starts, ends = [0, *(end for _, end in gone)], [*(first for first, _ in gone), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(starts, ends)))
        removed.append(len(text) - len(kept[-1]))
        spans.append(len(gone))
    return kept, pa.array(removed, pa.int64()), pa.array(spans, pa.int64())


@F.arrow_udf(T.StructType([
    T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
]))
def without_runs(packed: pa.Array, runs: pa.Array) -> pa.Array:
    kept, removed, spans = remaining(packed, runs)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), removed, spans], ["kept", "n_removed", "n_spans"])


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def text_without_runs(packed: pa.Array, runs: pa.Array) -> pa.Array:
    """As text; characters that a cut went through are left out."""
    kept, removed, _ = remaining(packed, runs)
    return pa.StructArray.from_arrays([pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()), removed], ["text", "n_removed"])


def with_unrepeated(docs: DataFrame, name: str = "unrepeated", cut: Callable[..., Column] = without_runs) -> DataFrame:
    """``docs`` with a struct in place of ``text``: what ``cut`` makes of it and its repeated runs.

    By default, that is ``kept`` bytes, ``n_removed`` bytes and ``n_spans``.

    Null texts count as empty. Null ids count as the largest. Rows that repeat an id are one
    document: they are not compared with each other. Texts shorter than ``LENGTH`` bytes repeat
    nothing. Other columns pass through.
    """
    bound_batches(docs.sparkSession)
    rows = numbered(docs)
    # Both joins below read this table as a whole, so Spark shuffles the texts once for the two.
    packed = rows.select("doc", "row", "rest", compressed("text").alias("packed"))
    bounds = splitters(rows, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = find_repeats(suffixes(packed.join(shared_leads(rows), "doc"), bounds), len(bounds) + 1)
    gathered = runs.groupBy("doc").agg(F.collect_list(F.struct("row", "first", "last")).alias("runs"))
    own = F.filter("runs", lambda run: run["row"] == F.col("row"))
    return packed.join(gathered, "doc", "left").select("rest.*", cut("packed", own).alias(name))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and texts without repeated passages.

    Documents of which nothing but white space is left go, unless nothing was removed from them.
    A column ``n_chars`` is counted anew. Null texts become empty. Null ids count as the largest; rows
    that repeat an id are one document. An empty table gives an empty result.
    """
    # Spark would run a deterministic function once more to filter by its result.
    trimmed = with_unrepeated(docs, "_left", text_without_runs.asNondeterministic()).withColumn("text", F.col("_left.text"))
    left = trimmed.filter((F.col("_left.n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_unrepeated(docs, "left")
    return found.select(
        "doc_id", (F.octet_length("left.kept") + F.col("left.n_removed")).cast("long").alias("n_bytes"),
        "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256"))
