"""Rendering of the reference SQL kept beside each plan."""

from __future__ import annotations

from chartwise import config
from chartwise.functions import temporal


def run_params(as_of=None, days: int | None = None, months: int | None = None) -> dict:
    """Timestamp literals derived from a run time, for SQL templates."""
    t = temporal.resolve_as_of(None, as_of)
    params = {
        "as_of": temporal.sql_ts(t),
        "midnight": temporal.sql_ts(temporal.midnight(t)),
        "statuses": ", ".join(str(s) for s in config.ACCEPTED_STATUSES),
    }
    if days is not None:
        params["form_from"] = temporal.sql_ts(temporal.days_before(t, days))
        params["ahead"] = temporal.sql_ts(temporal.days_after(t, days))
        params["days"] = str(days)
    if months is not None:
        params["cutoff"] = temporal.sql_ts(temporal.months_before(t, months))
    return params


def render(template: str, **params) -> str:
    return template.format(**params)
