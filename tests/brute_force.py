"""A row-at-a-time Python statement of the ingest rules, used to check the Spark plans.

It reads the same page bodies with the json module and applies records one by one
in arrival order, the way a per-record loader would.
"""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from fundwise.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, KEY, PROJECT_COLUMNS, SOURCE_FIELDS, TEXT_WIDTHS

SENTINELS = {"NaT", "nan", "None", ""}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?)?$")
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return v


def parse_date(s):
    if s is None or s in SENTINELS:
        return None
    m = ISO.match(s)
    if not m:
        return None
    date, hh, mi, ss, frac, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        t = dt.datetime(y, mo, d, int(hh or 0), int(mi or 0), int(ss or 0), int(((frac or "") + "000000")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0)
        t = t - sign * dt.timedelta(minutes=minutes)
    return t


def parse_amount(s):
    if s is None or not NUMERIC.match(s):
        return None
    try:
        v = Decimal(s.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e16") else None


def clean(rec, page_fields):
    out = {}
    for src, col in SOURCE_FIELDS.items():
        raw = as_text(rec.get(src))
        if col in AMOUNT_COLUMNS:
            if src not in page_fields:
                out[col] = None
            else:
                v = parse_amount(raw)
                out[col] = v if v is not None else Decimal("0.00")
            continue
        if raw in SENTINELS:
            raw = None
        if col == "disaster_number":
            out[col] = int(raw) if raw is not None else None
        elif col in DATE_COLUMNS:
            out[col] = parse_date(raw)
        elif col == "hash_value":
            out[col] = raw
        else:
            out[col] = raw[: TEXT_WIDTHS[col]] if raw is not None else None
    return out


def landed(pages_rows):
    """(page_id, pos, cleaned record, page_fields) in arrival order, each page_id once."""
    seen = {}
    for r in pages_rows:
        seen.setdefault(r["page_id"], r["body"])
    for page_id in sorted(seen):
        env = json.loads(seen[page_id])
        recs = env.get("PublicAssistanceFundedProjectsDetails") or []
        fields = set()
        for rec in recs:
            fields.update(rec.keys())
        for pos, rec in enumerate(recs):
            yield page_id, pos, clean(rec, fields), fields


def fold(base_rows, pages_rows):
    """The project table after applying every record in arrival order."""
    table = {tuple(r[k] for k in KEY): dict(r) for r in base_rows}
    for _, _, rec, fields in landed(pages_rows):
        key = (rec["disaster_number"], rec["pw_number"])
        row = table.setdefault(key, {c: None for c in PROJECT_COLUMNS})
        for src, col in SOURCE_FIELDS.items():
            if src in fields:
                row[col] = rec[col]
        row["created_at"] = None
        row["updated_at"] = None
    return list(table.values())
