"""Staff directory reports: identity linking, current roles, messaging use.

Every report starts from ``staff_latest_profile``: clinical-system staff
(``prsnl``) linked to directory accounts by username, each account's latest
role and its messaging profile, one row per account.  Filters such as
"active" or "role family" apply after that choice.

Scale notes.  Staff, alias, role and profile tables are dimension-sized;
the session feed is the fact table and is skewed per user.  Session
questions are answered by first reducing sessions to one row per user (or
per user and month) with partial aggregation before any shuffle, then
joining that reduced set to the staff rows (or by reading a maintained table
of daily counts, given as ``daily``), so no join ever carries the raw
feed and a hot user costs one pre-aggregated row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import temporal
from chartwise.functions.temporal import month_start, ts_lit
from chartwise.operators.joins import anti_join, link_identities, semi_join
from chartwise.operators.merge import ordered_text, sorted_text
from chartwise.operators.ranking import latest_per_key
from chartwise.sources.tables import Tables

PRSNL_COLUMNS = [
    "person_id", "name_full_formatted", "username", "active_ind", "position_cd", "physician_ind",
    "contributor_system_cd", "create_dt_tm", "active_status_dt_tm", "ods_update_dt_tm",
]
LATEST_COLUMNS = [
    "personnel_id", "person_id", "name_full_formatted", "username", "active_ind",
    "active_status_dt_tm", "delete_ind", "role_id", "role_name", "role_rpt_version",
    "role_rpt_extract_dttm", "ccmp_id", "extension", "directory_entry_id", "profile_rpt_version",
]


def _roles(personnel_role: DataFrame) -> DataFrame:
    return personnel_role.select(
        "personnel_id", "role_id", "role_name",
        F.col("rpt_ssid").alias("role_rpt_ssid"),
        F.col("rpt_extract_dttm").alias("role_rpt_extract_dttm"),
        F.col("rpt_last_processed_dttm").alias("role_rpt_last_processed_dttm"),
        F.col("rpt_version").alias("role_rpt_version"),
    )


def _role_order() -> list:
    return [
        F.col("role_rpt_version").desc_nulls_last(),
        F.col("role_rpt_extract_dttm").desc_nulls_last(),
        F.col("role_id").asc_nulls_last(),
        F.col("role_name").asc_nulls_last(),
        F.col("role_rpt_ssid").asc_nulls_last(),
        F.col("role_rpt_last_processed_dttm").asc_nulls_last(),
    ]


def _accounts_with_latest_role(prsnl: DataFrame, personnel_alias: DataFrame, personnel: DataFrame,
                               personnel_role: DataFrame, issuer: str) -> DataFrame:
    """One row per linked account: its first linked person and its latest role.

    Each side is reduced to one row per account before they meet, so no account multiplies its
    role versions by its links or profiles. Accounts without a role drop.
    """
    linked = latest_per_key(
        link_identities(prsnl, personnel_alias, context=config.USERNAME_CONTEXT, issuer=issuer),
        ["personnel_id"], [F.col("person_id").asc_nulls_last()])
    roles = latest_per_key(_roles(personnel_role), ["personnel_id"], _role_order())
    return linked.join(personnel.select("personnel_id", "delete_ind"), "personnel_id").join(roles, "personnel_id")


def staff_latest_profile_frames(prsnl: DataFrame, personnel_alias: DataFrame, personnel: DataFrame,
                                personnel_role: DataFrame, connect_profile: DataFrame,
                                issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """One row per linked account: latest role, then latest messaging profile."""
    profiles = latest_per_key(
        connect_profile.select(
            "personnel_id", "ccmp_id", "extension", "directory_entry_id",
            F.col("rpt_version").alias("profile_rpt_version")),
        ["personnel_id"],
        [F.col("profile_rpt_version").desc_nulls_last(),
         *[F.col(c).asc_nulls_last() for c in ("ccmp_id", "extension", "directory_entry_id")]])
    accounts = _accounts_with_latest_role(prsnl, personnel_alias, personnel, personnel_role, issuer)
    return accounts.join(profiles, "personnel_id", "left").select(*LATEST_COLUMNS)


def _latest(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    t = Tables(spark, root)
    return staff_latest_profile_frames(t.prsnl, t.personnel_alias, t.personnel, t.personnel_role,
                                       t.connect_profile, issuer)


def staff_latest_profile(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Linked staff with each account's latest role and messaging profile: the base of the staff reports."""
    return _latest(spark, root, issuer)


def staff_current_role(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER,
                       username: str | None = None) -> DataFrame:
    """Each linked staff member's clinical record, directory account and latest role."""
    t = Tables(spark, root)
    latest = _accounts_with_latest_role(t.prsnl, t.personnel_alias, t.personnel, t.personnel_role, issuer)
    if username is not None:
        latest = latest.filter(F.col("username") == username)
    return latest.select(
        "personnel_id", *PRSNL_COLUMNS, "delete_ind", "role_id", "role_name", "role_rpt_ssid",
        "role_rpt_extract_dttm", "role_rpt_last_processed_dttm", "role_rpt_version",
        F.lit(1).cast("int").alias("current_rolenum"),
    )


def _users_since(sessions: DataFrame, since, daily: DataFrame | None = None) -> DataFrame:
    """Distinct user ids with a session started after ``since`` (None: any time).

    ``daily`` is a table of counts per user and day, as ``streaming.session_counts`` maintains it. It
    is partitioned by day, so only the files of the days since then are read.
    """
    if daily is not None:
        if since is not None:
            daily = daily.filter((F.col("day") >= F.to_date(ts_lit(since))) & (F.col("last_start") > ts_lit(since)))
        return daily.select(F.col("user_id").alias("ccmp_id")).distinct()
    s = sessions.filter(F.col("user_id").isNotNull())
    if since is not None:
        s = s.filter(F.col("create_dttm") > ts_lit(since))
    return s.select(F.col("user_id").alias("ccmp_id")).distinct()


def staff_idle(spark: SparkSession, root: str, as_of=None, months: int = config.IDLE_MONTHS,
               issuer: str = config.CLINICAL_ISSUER,
               daily: DataFrame | None = None) -> DataFrame:
    """Names of linked staff with no messaging session in the last ``months`` months.

    Staff without a messaging profile have no sessions and are included.
    Namesakes merge into one row.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    recent = _users_since(t.connect_session, temporal.months_before(as_of, months), daily)
    idle = anti_join(_latest(spark, root, issuer), recent, "ccmp_id")
    return idle.select("name_full_formatted").distinct().select(
        "name_full_formatted", F.lit(0).cast("bigint").alias("session_number")
    )


def staff_never_active(spark: SparkSession, root: str, as_of=None, months: int = config.IDLE_MONTHS,
                       role_prefix: str = config.ROLE_PREFIX,
                       limit: int | None = config.NEVER_ACTIVE_LIMIT,
                       issuer: str = config.CLINICAL_ISSUER,
                       daily: DataFrame | None = None) -> DataFrame:
    """Long-standing active accounts in a role family with profile and extension but no session ever.

    The first ``limit`` by name; all of them if it is None.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    cutoff = temporal.months_before(as_of, months)
    cand = _latest(spark, root, issuer).filter(
        (F.col("active_ind") == 1)
        & (F.col("active_status_dt_tm") < ts_lit(cutoff))
        & F.col("ccmp_id").isNotNull()
        & F.col("extension").isNotNull()
        & F.col("role_name").startswith(role_prefix)
    )
    keys = ["name_full_formatted", "username", "role_name", "ccmp_id", "extension"]
    never = anti_join(cand, _users_since(t.connect_session, None, daily), "ccmp_id").select(*keys).distinct()
    if limit is not None:
        never = never.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(limit)
    return never.select(*keys, F.lit(0).cast("bigint").alias("session_number"))


def staff_extensions(spark: SparkSession, root: str, prefix: str = config.EXTENSION_PREFIX,
                     issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Active linked staff with a messaging profile whose extension has the site prefix, by role."""
    rows = _latest(spark, root, issuer).filter(
        (F.col("active_ind") == 1) & F.col("ccmp_id").isNotNull() & F.col("extension").startswith(prefix)
    )
    return rows.select(
        "personnel_id", "name_full_formatted", "username", "role_name", "ccmp_id", "extension"
    ).orderBy(F.col("role_name").asc_nulls_last(), F.col("personnel_id").asc_nulls_last())


PROFILE_COLUMNS = ["personnel_id", "ccmp_id", "extension", "directory_entry_id", "rpt_ssid",
                   "rpt_extract_dttm", "rpt_last_processed_dttm", "rpt_version"]
ASSIGNMENT_COLUMNS = ["care_position_profile_id", "care_position_name", "assignment_start_dttm",
                      "assignment_end_dttm"]


def staff_assignments(spark: SparkSession, root: str, username: str,
                      issuer: str = config.CLINICAL_ISSUER,
                      limit: int = config.ASSIGNMENT_LIMIT) -> DataFrame:
    """The ``limit`` most recent care-position assignments claimed by a staff member.

    Found through the username alias and every messaging profile of the
    account (no role ranking, so profile versions multiply rows).
    """
    t = Tables(spark, root)
    staff = t.prsnl.select("username").filter(F.col("username") == username)
    linked = link_identities(staff, t.personnel_alias, context=config.USERNAME_CONTEXT, issuer=issuer)
    rows = (
        linked.join(t.connect_profile.select(*PROFILE_COLUMNS), "personnel_id", "inner")
        .join(t.personnel_assignment.select("personnel_id", *ASSIGNMENT_COLUMNS), "personnel_id", "inner")
    )
    order = [
        F.col("assignment_start_dttm").desc_nulls_last(),
        F.col("assignment_end_dttm").desc_nulls_first(),
        F.col("care_position_profile_id").asc_nulls_last(),
        F.col("rpt_version").asc_nulls_last(),
        F.col("ccmp_id").asc_nulls_last(),
        F.col("extension").asc_nulls_last(),
        F.col("directory_entry_id").asc_nulls_last(),
        F.col("rpt_ssid").asc_nulls_last(),
        F.col("rpt_extract_dttm").asc_nulls_last(),
        F.col("rpt_last_processed_dttm").asc_nulls_last(),
        F.col("care_position_name").asc_nulls_last(),
    ]
    return rows.orderBy(*order).limit(limit).select(*PROFILE_COLUMNS, *ASSIGNMENT_COLUMNS)


def staff_open_positions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per account with any assignment: the care positions it holds open at ``as_of``."""
    as_of = temporal.resolve_as_of(spark, as_of)
    at = ts_lit(as_of)
    rows = Tables(spark, root).personnel_assignment
    is_open = (F.col("assignment_start_dttm") <= at) & temporal.open_at(F.col("assignment_end_dttm"), at)
    marked = rows.select("personnel_id", F.when(is_open, F.col("care_position_name")).alias("_open_name"),
                         is_open.alias("_open"))
    return marked.groupBy("personnel_id").agg(
        sorted_text("_open_name", ", ").alias("positions"),
        F.count(F.when(F.col("_open"), 1)).alias("n_open"),
    )


def _sessions_per_user(sessions: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """Distinct sessions and latest start per user id (re-delivered rows count once)."""
    if daily is not None:
        return daily.groupBy(F.col("user_id").alias("ccmp_id")).agg(
            F.sum("n_sessions").alias("n_sessions"), F.max("last_start").alias("last_session_dttm"))
    return sessions.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("ccmp_id")).agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.max("create_dttm").alias("last_session_dttm"),
    )


def staff_last_session(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER,
                       daily: DataFrame | None = None) -> DataFrame:
    """Every linked account with a messaging profile: latest session start and distinct sessions."""
    t = Tables(spark, root)
    staff = _latest(spark, root, issuer).filter(F.col("ccmp_id").isNotNull())
    per_user = _sessions_per_user(t.connect_session, daily)
    return staff.join(per_user, "ccmp_id", "left").select(
        "personnel_id", "username", "ccmp_id",
        F.coalesce(F.col("n_sessions"), F.lit(0)).cast("bigint").alias("n_sessions"),
        "last_session_dttm",
    )


def session_activity_by_role(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Monthly sessions and distinct active users per current staff role.

    Sessions are first reduced to distinct counts per (user, month); a
    session belongs to one user, so per-user counts add up exactly once each
    user id is counted once per role.
    """
    t = Tables(spark, root)
    per_user_month = (
        t.connect_session.filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("ccmp_id"), month_start("create_dttm").alias("month"))
        .agg(F.count_distinct("session_id").alias("n"))
    )
    staff = _latest(spark, root, issuer).filter(F.col("ccmp_id").isNotNull()).select(
        "ccmp_id", "role_name", "personnel_id"
    )
    joined = per_user_month.join(staff, "ccmp_id", "inner")
    sessions = (
        joined.select("role_name", "month", "ccmp_id", "n").distinct()
        .groupBy("role_name", "month").agg(F.sum("n").alias("n_sessions"))
    )
    users = joined.groupBy("role_name", "month").agg(F.count_distinct("personnel_id").alias("n_users"))
    cond = sessions["role_name"].eqNullSafe(users["role_name"]) & (sessions["month"] == users["month"])
    return sessions.join(users, cond, "inner").select(
        sessions["role_name"], sessions["month"],
        sessions["n_sessions"].cast("bigint").alias("n_sessions"), users["n_users"],
    )


def staff_idle_by_role(spark: SparkSession, root: str, as_of=None, months: int = config.IDLE_MONTHS,
                       issuer: str = config.CLINICAL_ISSUER,
                       daily: DataFrame | None = None) -> DataFrame:
    """Per current role: active linked accounts and those without a session in ``months`` months."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    recent = _users_since(t.connect_session, temporal.months_before(as_of, months), daily).withColumn(
        "_recent", F.lit(True)
    )
    active = _latest(spark, root, issuer).filter(F.col("active_ind") == 1)
    flagged = active.join(recent, "ccmp_id", "left")
    return flagged.groupBy("role_name").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.col("_recent").isNull(), 1)).alias("n_idle"),
    )


def _username_aliases(personnel_alias: DataFrame, issuer: str) -> DataFrame:
    return personnel_alias.filter(
        (F.col("alias_context") == config.USERNAME_CONTEXT) & (F.col("alias_issuer") == issuer)
    )


def username_link_audit(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Why clinical-system staff fail to link: NULL username, case or space difference, or no alias."""
    t = Tables(spark, root)
    aliases = _username_aliases(t.personnel_alias, issuer)
    exact = aliases.select(F.col("alias_id").alias("username")).distinct()
    unlinked = anti_join(t.prsnl.select("person_id", "username"), exact, "username")
    loose = aliases.groupBy(F.upper(F.trim(F.col("alias_id"))).alias("_norm")).agg(
        F.min("alias_id").alias("_candidate")
    )
    joined = unlinked.join(loose, F.upper(F.trim(F.col("username"))) == F.col("_norm"), "left")
    reason = (
        F.when(F.col("username").isNull(), F.lit("null_username"))
        .when(F.col("_candidate").isNotNull(), F.lit("case_or_space"))
        .otherwise(F.lit("no_alias"))
    )
    return joined.select(
        "person_id", "username", reason.alias("reason"),
        F.when(F.col("username").isNotNull(), F.col("_candidate")).alias("candidate"),
    )


def _extension_fault(prefix: str):
    """What is wrong with ``extension``, or NULL."""
    ext = F.col("extension")
    return (
        F.when(ext.isNull(), F.lit("missing"))
        .when(~ext.rlike(r"^[0-9]{10}\z"), F.lit("not_10_digits"))
        .when(~ext.startswith(prefix), F.lit("wrong_prefix"))
    )


def extension_audit(spark: SparkSession, root: str, prefix: str = config.EXTENSION_PREFIX,
                    issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Active linked staff with a profile whose extension is missing, not ten digits, or lacks the prefix."""
    rows = _latest(spark, root, issuer).filter((F.col("active_ind") == 1) & F.col("ccmp_id").isNotNull())
    reason = _extension_fault(prefix)
    return rows.select("personnel_id", "username", "role_name", "extension", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def shared_extensions(spark: SparkSession, root: str) -> DataFrame:
    """Phone extensions held by more than one directory account (any profile version)."""
    pairs = Tables(spark, root).connect_profile.filter(F.col("extension").isNotNull()).select(
        "extension", "personnel_id"
    ).distinct()
    return pairs.groupBy("extension").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        sorted_text("personnel_id", ", ").alias("accounts"),
    ).filter(F.col("n_accounts") >= 2)


def role_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose highest role version is shared by different role rows."""
    roles = Tables(spark, root).personnel_role.select(
        "personnel_id", "rpt_version", "role_id", "role_name"
    )
    top = roles.groupBy("personnel_id").agg(F.max("rpt_version").alias("rpt_version"))
    at_top = roles.join(top, ["personnel_id", "rpt_version"], "inner").distinct()
    names = at_top.select("personnel_id", "rpt_version", "role_name").distinct()
    counted = at_top.groupBy("personnel_id", "rpt_version").agg(
        F.count(F.lit(1)).alias("n_roles")
    ).filter(F.col("n_roles") >= 2)
    merged = names.groupBy("personnel_id").agg(sorted_text("role_name", ", ").alias("roles"))
    return counted.join(merged, "personnel_id", "inner").select(
        "personnel_id", "rpt_version", "n_roles", "roles"
    )


def staff_extract_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest extract time and row count of each synced staff table."""
    t = Tables(spark, root)
    parts = []
    for name in ("personnel_role", "connect_profile", "connect_session"):
        parts.append(
            getattr(t, name).agg(
                F.lit(name).alias("table_name"),
                F.min("rpt_extract_dttm").alias("first_extract"),
                F.max("rpt_extract_dttm").alias("last_extract"),
                F.count(F.lit(1)).alias("n_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def assignments_in_effect(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Assignments started before ``as_of`` and not ended by it (strict on both ends)."""
    as_of = temporal.resolve_as_of(spark, as_of)
    at = ts_lit(as_of)
    rows = Tables(spark, root).personnel_assignment
    end = F.col("assignment_end_dttm")
    return rows.filter((F.col("assignment_start_dttm") < at) & (end.isNull() | (end > at)))


def on_duty_contacts(spark: SparkSession, root: str, as_of=None, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Who holds each care position at ``as_of``, with role, messaging profile and extension.

    One row per assignment in effect; the contact columns are NULL for holders that no
    clinical-system username links to.
    """
    contacts = _latest(spark, root, issuer).select(
        "personnel_id", "name_full_formatted", "role_name", "ccmp_id", "extension")
    return assignments_in_effect(spark, root, as_of).join(contacts, "personnel_id", "left").select(
        "care_position_profile_id", "care_position_name", "personnel_id", "assignment_start_dttm",
        "name_full_formatted", "role_name", "ccmp_id", "extension")


def assignments_starting_soon(spark: SparkSession, root: str, as_of=None, days: int = 14) -> DataFrame:
    """Assignments starting from today's midnight to midnight ``days`` days on, both inclusive."""
    as_of = temporal.resolve_as_of(spark, as_of)
    rows = Tables(spark, root).personnel_assignment
    return rows.filter(temporal.within_next(F.col("assignment_start_dttm"), as_of, days))


def accounts_without_link(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Directory accounts no username links to, or with no role history."""
    t = Tables(spark, root)
    usernames = t.prsnl.select(F.col("username").alias("alias_id")).distinct()
    linked = semi_join(_username_aliases(t.personnel_alias, issuer), usernames, "alias_id").select(
        "personnel_id"
    ).distinct().withColumn("linked", F.lit(True))
    roles = t.personnel_role.select("personnel_id").distinct().withColumn("has_role", F.lit(True))
    rows = t.personnel.select("personnel_id", "delete_ind").join(linked, "personnel_id", "left").join(
        roles, "personnel_id", "left"
    )
    return rows.select(
        "personnel_id", "delete_ind",
        F.coalesce(F.col("linked"), F.lit(False)).alias("linked"),
        F.coalesce(F.col("has_role"), F.lit(False)).alias("has_role"),
    ).filter(~F.col("linked") | ~F.col("has_role"))


MISMATCH_REASONS = ("matched", "null_user", "case_only", "unknown")


def session_user_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions by how their user id matches a messaging profile id."""
    t = Tables(spark, root)
    per_user = t.connect_session.groupBy("user_id").agg(F.count_distinct("session_id").alias("n"))
    exact = t.connect_profile.filter(F.col("ccmp_id").isNotNull()).select(
        F.col("ccmp_id").alias("user_id")
    ).distinct().withColumn("_exact", F.lit(True))
    loose = t.connect_profile.filter(F.col("ccmp_id").isNotNull()).select(
        F.lower("ccmp_id").alias("_lower")
    ).distinct().withColumn("_loose", F.lit(True))
    flagged = per_user.join(exact, "user_id", "left").join(
        loose, F.lower(F.col("user_id")) == F.col("_lower"), "left"
    )
    reason = (
        F.when(F.col("_exact").isNotNull(), F.lit("matched"))
        .when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("_loose").isNotNull(), F.lit("case_only"))
        .otherwise(F.lit("unknown"))
    )
    sums = flagged.select(reason.alias("reason"), "n").agg(*[
        F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0)).cast("bigint").alias(r)
        for r in MISMATCH_REASONS
    ])
    return sums.select(
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_sessions")) for r in MISMATCH_REASONS
        ])).alias("s")
    ).select("s.*")


def staff_without_profile(spark: SparkSession, root: str, issuer: str = config.CLINICAL_ISSUER) -> DataFrame:
    """Active linked staff whose account has no messaging profile row."""
    t = Tables(spark, root)
    rows = _latest(spark, root, issuer).filter(F.col("active_ind") == 1)
    return anti_join(rows, t.connect_profile.select("personnel_id"), "personnel_id").select(
        "personnel_id", "name_full_formatted", "username", "role_name", "active_status_dt_tm"
    )


def staff_access_review(spark: SparkSession, root: str, as_of=None, issuer: str = config.DIRECTORY_ISSUER,
                        months: int = config.IDLE_MONTHS, prefix: str = config.EXTENSION_PREFIX,
                        daily: DataFrame | None = None) -> DataFrame:
    """Every account linked through ``issuer`` with what a reviewer of access rights needs to see.

    Role, messaging profile, what is wrong with the phone extension, session count and latest session,
    whether the account was ``idle`` for ``months`` months, and the care positions it holds open.
    Inactive and deleted accounts are included.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    cutoff = ts_lit(temporal.months_before(as_of, months))
    with_profile = t.connect_profile.select("personnel_id").distinct().withColumn("has_profile", F.lit(True))
    rows = (
        _latest(spark, root, issuer)
        .join(with_profile, "personnel_id", "left")
        .join(_sessions_per_user(t.connect_session, daily), "ccmp_id", "left")
        .join(staff_open_positions(spark, root, as_of), "personnel_id", "left")
    )
    return rows.select(
        "personnel_id", "name_full_formatted", "username", "active_ind", "delete_ind", "role_name", "ccmp_id", "extension",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        F.when(F.col("ccmp_id").isNotNull(), _extension_fault(prefix)).alias("extension_fault"),
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"), "last_session_dttm",
        (F.col("last_session_dttm").isNull() | (F.col("last_session_dttm") <= cutoff)).alias("idle"),
        F.coalesce("positions", F.lit("")).alias("positions"), F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
    )


def staff_issuer_differences(spark: SparkSession, root: str, as_of=None,
                             issuers: tuple[str, str] = (config.CLINICAL_ISSUER, config.DIRECTORY_ISSUER)) -> DataFrame:
    """Rows of the idle, never-active and extension reports that only one of two alias issuers yields."""
    columns = ["personnel_id", "name_full_formatted", "username", "role_name", "ccmp_id", "extension"]

    def reports(issuer: str) -> DataFrame:
        made = {
            "staff_idle": staff_idle(spark, root, as_of, issuer=issuer),
            "staff_never_active": staff_never_active(spark, root, as_of, limit=None, issuer=issuer),
            "staff_extensions": staff_extensions(spark, root, issuer=issuer),
        }
        rows = [
            found.select(F.lit(name).alias("report"), *[
                (F.col(c) if c in found.columns else F.lit(None).cast("string")).alias(c) for c in columns])
            for name, found in made.items()]
        return reduce(DataFrame.unionByName, rows).withColumn("issuer", F.lit(issuer))

    if issuers[0] == issuers[1]:
        return reports(issuers[0]).filter(F.lit(False)).select("report", "issuer", *columns)
    both = reports(issuers[0]).unionByName(reports(issuers[1]))
    found = both.groupBy("report", *columns).agg(F.min("issuer").alias("issuer"), F.max("issuer").alias("_other"))
    return found.filter(F.col("issuer") == F.col("_other")).select("report", "issuer", *columns)


def staff_role_history(spark: SparkSession, root: str) -> DataFrame:
    """Per account: role changes in version order as one text, first extract and current role."""
    rows = Tables(spark, root).personnel_role.distinct()
    current_key = F.struct(
        (-F.col("rpt_version")).alias("v"), F.col("role_id").alias("id"),
        F.col("role_name").isNull().alias("nn"), F.col("role_name").alias("n"),
    )
    return rows.groupBy("personnel_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        ordered_text("role_name", "; ", ["rpt_version ASC", "role_id ASC", "role_name ASC"]).alias("roles"),
        F.min("rpt_extract_dttm").alias("first_extract"),
        F.min_by("role_name", current_key).alias("current_role"),
    )


def approx_session_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per session type.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged across tasks, so a type holding most sessions
    never gathers its rows in one place.
    """
    rows = Tables(spark, root).connect_session.filter(F.col("end_dttm").isNotNull()).select(
        "session_id", "session_type", "create_dttm", "end_dttm"
    ).distinct()
    dur = F.timestamp_diff("SECOND", F.col("create_dttm"), F.col("end_dttm"))
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("session_type").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q")).select(
        "session_type", "n_sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct messaging users per day (HyperLogLog++ sketch per day)."""
    s = Tables(spark, root).connect_session
    return s.groupBy(F.to_date("create_dttm").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


# --------------------------------------------------------- reference SQL

# Linked accounts with every role and profile row, ranked; ``ranked`` keeps
# the rank so reports can take row 1.
STAFF_LATEST_CTE_SQL = """
joined AS (
  SELECT pa.personnel_id, p.person_id, p.name_full_formatted, p.username, p.active_ind,
         p.active_status_dt_tm, d.delete_ind, r.role_id, r.role_name,
         r.rpt_version AS role_rpt_version, r.rpt_extract_dttm AS role_rpt_extract_dttm,
         c.ccmp_id, c.extension, c.directory_entry_id, c.rpt_version AS profile_rpt_version
  FROM prsnl p
  JOIN personnel_alias pa ON pa.alias_id = p.username AND pa.alias_context = 'USERNAME'
   AND pa.alias_issuer = '{issuer}'
  JOIN personnel d ON d.personnel_id = pa.personnel_id
  JOIN personnel_role r ON r.personnel_id = pa.personnel_id
  LEFT JOIN connect_profile c ON c.personnel_id = pa.personnel_id
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY personnel_id ORDER BY
      role_rpt_version DESC NULLS LAST, role_rpt_extract_dttm DESC NULLS LAST,
      role_id ASC NULLS LAST, role_name ASC NULLS LAST, profile_rpt_version DESC NULLS LAST,
      ccmp_id ASC NULLS LAST, extension ASC NULLS LAST, person_id ASC NULLS LAST,
      directory_entry_id ASC NULLS LAST) AS rn
    FROM joined) WHERE rn = 1
)"""

STAFF_LATEST_PROFILE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + "\nSELECT * FROM latest"

STAFF_CURRENT_ROLE_SQL = """
WITH joined AS (
  SELECT pa.personnel_id, p.*, d.delete_ind, r.role_id, r.role_name, r.rpt_ssid AS role_rpt_ssid,
         r.rpt_extract_dttm AS role_rpt_extract_dttm,
         r.rpt_last_processed_dttm AS role_rpt_last_processed_dttm, r.rpt_version AS role_rpt_version
  FROM prsnl p
  JOIN personnel_alias pa ON pa.alias_id = p.username AND pa.alias_context = 'USERNAME'
   AND pa.alias_issuer = '{issuer}'
  JOIN personnel d ON d.personnel_id = pa.personnel_id
  JOIN personnel_role r ON r.personnel_id = pa.personnel_id
)
SELECT personnel_id, person_id, name_full_formatted, username, active_ind, position_cd, physician_ind,
       contributor_system_cd, create_dt_tm, active_status_dt_tm, ods_update_dt_tm, delete_ind, role_id,
       role_name, role_rpt_ssid, role_rpt_extract_dttm, role_rpt_last_processed_dttm, role_rpt_version,
       CAST(1 AS INTEGER) AS current_rolenum
FROM (
  SELECT *, row_number() OVER (PARTITION BY personnel_id ORDER BY
    role_rpt_version DESC NULLS LAST, role_rpt_extract_dttm DESC NULLS LAST, role_id ASC NULLS LAST,
    role_name ASC NULLS LAST, person_id ASC NULLS LAST, role_rpt_ssid ASC NULLS LAST,
    role_rpt_last_processed_dttm ASC NULLS LAST) AS rn
  FROM joined) WHERE rn = 1"""

STAFF_IDLE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT DISTINCT l.name_full_formatted, CAST(0 AS BIGINT) AS session_number
FROM latest l
LEFT JOIN connect_session s ON s.user_id = l.ccmp_id AND s.create_dttm > {cutoff}
WHERE s.session_id IS NULL"""

STAFF_NEVER_ACTIVE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT name_full_formatted, username, role_name, ccmp_id, extension, count(s.session_id) AS session_number
FROM latest l LEFT JOIN connect_session s ON s.user_id = l.ccmp_id
WHERE l.active_ind = 1 AND l.active_status_dt_tm < {cutoff} AND l.ccmp_id IS NOT NULL
  AND l.extension IS NOT NULL AND starts_with(l.role_name, '{role_prefix}')
GROUP BY name_full_formatted, username, role_name, ccmp_id, extension
HAVING count(s.session_id) = 0
ORDER BY role_name ASC NULLS LAST, name_full_formatted ASC NULLS LAST, username ASC NULLS LAST,
         ccmp_id ASC NULLS LAST, extension ASC NULLS LAST
LIMIT {limit}"""

STAFF_EXTENSIONS_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT personnel_id, name_full_formatted, username, role_name, ccmp_id, extension FROM latest
WHERE active_ind = 1 AND ccmp_id IS NOT NULL AND starts_with(extension, '{prefix}')
ORDER BY role_name ASC NULLS LAST, personnel_id"""

STAFF_ASSIGNMENTS_SQL = """
SELECT personnel_id, ccmp_id, extension, directory_entry_id, rpt_ssid, rpt_extract_dttm,
       rpt_last_processed_dttm, rpt_version, care_position_profile_id, care_position_name,
       assignment_start_dttm, assignment_end_dttm
FROM (
  SELECT c.*, a.care_position_profile_id, a.care_position_name, a.assignment_start_dttm,
         a.assignment_end_dttm,
         row_number() OVER (PARTITION BY p.username ORDER BY a.assignment_start_dttm DESC NULLS LAST,
           a.assignment_end_dttm DESC NULLS FIRST, a.care_position_profile_id ASC NULLS LAST,
           c.rpt_version ASC NULLS LAST, c.ccmp_id ASC NULLS LAST, c.extension ASC NULLS LAST,
           c.directory_entry_id ASC NULLS LAST, c.rpt_ssid ASC NULLS LAST,
           c.rpt_extract_dttm ASC NULLS LAST, c.rpt_last_processed_dttm ASC NULLS LAST,
           a.care_position_name ASC NULLS LAST) AS rn
  FROM prsnl p
  JOIN personnel_alias pa ON pa.alias_id = p.username AND pa.alias_context = 'USERNAME'
   AND pa.alias_issuer = '{issuer}'
  JOIN connect_profile c ON c.personnel_id = pa.personnel_id
  JOIN personnel_assignment a ON a.personnel_id = pa.personnel_id
  WHERE p.username = '{username}'
) WHERE rn <= {limit}"""

STAFF_OPEN_POSITIONS_SQL = """
SELECT personnel_id,
       coalesce(string_agg(CASE WHEN is_open THEN care_position_name END, ', '
                           ORDER BY CASE WHEN is_open THEN care_position_name END), '') AS positions,
       count(*) FILTER (WHERE is_open) AS n_open
FROM (SELECT *, assignment_start_dttm <= {as_of}
                AND (assignment_end_dttm IS NULL OR assignment_end_dttm >= {as_of}) AS is_open
      FROM personnel_assignment)
GROUP BY personnel_id"""

STAFF_LAST_SESSION_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT l.personnel_id, l.username, l.ccmp_id, count(DISTINCT s.session_id) AS n_sessions,
       max(s.create_dttm) AS last_session_dttm
FROM latest l LEFT JOIN connect_session s ON s.user_id = l.ccmp_id
WHERE l.ccmp_id IS NOT NULL
GROUP BY l.personnel_id, l.username, l.ccmp_id"""

SESSION_ACTIVITY_BY_ROLE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT l.role_name, CAST(date_trunc('month', s.create_dttm) AS DATE) AS month,
       count(DISTINCT s.session_id) AS n_sessions, count(DISTINCT l.personnel_id) AS n_users
FROM connect_session s JOIN latest l ON l.ccmp_id = s.user_id
GROUP BY 1, 2"""

STAFF_IDLE_BY_ROLE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT role_name, count(*) AS n_active,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM connect_session s WHERE s.user_id = l.ccmp_id AND s.create_dttm > {cutoff})) AS n_idle
FROM latest l WHERE active_ind = 1
GROUP BY role_name"""

USERNAME_LINK_AUDIT_SQL = """
WITH aliases AS (
  SELECT * FROM personnel_alias WHERE alias_context = 'USERNAME' AND alias_issuer = '{issuer}'
)
SELECT p.person_id, p.username,
       CASE WHEN p.username IS NULL THEN 'null_username'
            WHEN c.candidate IS NOT NULL THEN 'case_or_space' ELSE 'no_alias' END AS reason,
       CASE WHEN p.username IS NOT NULL THEN c.candidate END AS candidate
FROM prsnl p
LEFT JOIN LATERAL (
  SELECT min(a.alias_id) AS candidate FROM aliases a
  WHERE upper(trim(a.alias_id)) = upper(trim(p.username))
) c ON TRUE
WHERE NOT EXISTS (SELECT 1 FROM aliases a WHERE a.alias_id = p.username)"""

EXTENSION_AUDIT_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT * FROM (
  SELECT personnel_id, username, role_name, extension,
         CASE WHEN extension IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(extension, '[0-9]{{10}}') THEN 'not_10_digits'
              WHEN NOT starts_with(extension, '{prefix}') THEN 'wrong_prefix' END AS reason
  FROM latest WHERE active_ind = 1 AND ccmp_id IS NOT NULL
) WHERE reason IS NOT NULL"""

SHARED_EXTENSIONS_SQL = """
SELECT extension, count(DISTINCT personnel_id) AS n_accounts,
       string_agg(DISTINCT personnel_id, ', ' ORDER BY personnel_id) AS accounts
FROM connect_profile WHERE extension IS NOT NULL
GROUP BY extension HAVING count(DISTINCT personnel_id) >= 2"""

ROLE_VERSION_TIES_SQL = """
WITH top AS (
  SELECT r.* FROM personnel_role r
  WHERE r.rpt_version = (SELECT max(rpt_version) FROM personnel_role x WHERE x.personnel_id = r.personnel_id)
)
SELECT personnel_id, max(rpt_version) AS rpt_version, count(DISTINCT (role_id, role_name)) AS n_roles,
       coalesce(string_agg(DISTINCT role_name, ', ' ORDER BY role_name), '') AS roles
FROM top GROUP BY personnel_id HAVING count(DISTINCT (role_id, role_name)) >= 2"""

STAFF_EXTRACT_COVERAGE_SQL = """
SELECT 'personnel_role' AS table_name, min(rpt_extract_dttm) AS first_extract,
       max(rpt_extract_dttm) AS last_extract, count(*) AS n_rows FROM personnel_role
UNION ALL SELECT 'connect_profile', min(rpt_extract_dttm), max(rpt_extract_dttm), count(*) FROM connect_profile
UNION ALL SELECT 'connect_session', min(rpt_extract_dttm), max(rpt_extract_dttm), count(*) FROM connect_session"""

ASSIGNMENTS_IN_EFFECT_SQL = """
SELECT * FROM personnel_assignment
WHERE assignment_start_dttm < {as_of} AND (assignment_end_dttm IS NULL OR assignment_end_dttm > {as_of})"""

ASSIGNMENTS_STARTING_SOON_SQL = """
SELECT * FROM personnel_assignment WHERE assignment_start_dttm BETWEEN {midnight} AND {ahead}"""

ACCOUNTS_WITHOUT_LINK_SQL = """
SELECT * FROM (
  SELECT d.personnel_id, d.delete_ind,
         EXISTS (SELECT 1 FROM personnel_alias a JOIN prsnl p ON p.username = a.alias_id
                 WHERE a.personnel_id = d.personnel_id AND a.alias_context = 'USERNAME'
                   AND a.alias_issuer = '{issuer}') AS linked,
         EXISTS (SELECT 1 FROM personnel_role r WHERE r.personnel_id = d.personnel_id) AS has_role
  FROM personnel d
) WHERE NOT linked OR NOT has_role"""

SESSION_USER_MISMATCH_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id FROM connect_session),
r AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM connect_profile c WHERE c.ccmp_id = s.user_id) THEN 'matched'
    WHEN s.user_id IS NULL THEN 'null_user'
    WHEN EXISTS (SELECT 1 FROM connect_profile c WHERE lower(c.ccmp_id) = lower(s.user_id)) THEN 'case_only'
    ELSE 'unknown' END AS reason
  FROM s
),
reasons AS (SELECT * FROM (VALUES ('matched'), ('null_user'), ('case_only'), ('unknown')) v(reason))
SELECT reasons.reason, count(r.reason) AS n_sessions
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason"""

STAFF_WITHOUT_PROFILE_SQL = "WITH " + STAFF_LATEST_CTE_SQL + """
SELECT personnel_id, name_full_formatted, username, role_name, active_status_dt_tm FROM latest l
WHERE active_ind = 1 AND NOT EXISTS (SELECT 1 FROM connect_profile c WHERE c.personnel_id = l.personnel_id)"""

STAFF_ROLE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM personnel_role),
cur AS (
  SELECT personnel_id, role_name AS current_role FROM (
    SELECT *, row_number() OVER (PARTITION BY personnel_id ORDER BY rpt_version DESC, role_id ASC,
                                 role_name ASC NULLS LAST) AS rn FROM d) WHERE rn = 1
)
SELECT d.personnel_id, count(*) AS n_versions,
       coalesce(string_agg(role_name, '; ' ORDER BY rpt_version, role_id, role_name), '') AS roles,
       min(rpt_extract_dttm) AS first_extract, any_value(cur.current_role) AS current_role
FROM d JOIN cur ON cur.personnel_id = d.personnel_id
GROUP BY d.personnel_id"""


def staff_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Directory accounts grouped transitively by shared alias values (context and id, issuer ignored)."""
    from chartwise.operators.components import connected_components
    from chartwise.session import shared_dir

    shared_dir(spark)
    pa = Tables(spark, root).personnel_alias
    membership = pa.select(
        F.col("personnel_id").alias("node"), F.struct("alias_context", "alias_id").alias("key")
    )
    comps = connected_components(membership)
    return comps.select(
        F.col("node").alias("personnel_id"), F.col("component").alias("cluster_id"),
        F.col("size").cast("bigint").alias("cluster_size"),
    )


STAFF_ACCOUNT_CLUSTERS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT personnel_id AS node FROM personnel_alias),
links AS (
  SELECT DISTINCT a.personnel_id AS src, b.personnel_id AS dst
  FROM personnel_alias a JOIN personnel_alias b
    ON a.alias_context = b.alias_context AND a.alias_id = b.alias_id
),
reach(node, other) AS (
  SELECT node, node FROM ids
  UNION
  SELECT r.node, l.dst FROM reach r JOIN links l ON l.src = r.other
),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS personnel_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp"""
