"""Plain-Python versions of the load rules, used to check the Spark jobs on small tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

STR, LIST, DICT = str, list, dict
TYPES = {
    "doi": str, "url": str, "publisher": str, "type": str,
    "issn": ("list", str), "container_title": ("list", str), "title": ("list", str),
    "issn_type": ("list", {"type": str, "value": str}),
    "reference": ("list", {"doi": str}),
    "author": ("list", {"orcid": str, "family": str, "given": str, "affiliation": ("list", {"name": str})}),
    "created": {"date_parts": ("list", ("list", int)), "date_time": str},
    "deposited": {"date_parts": ("list", ("list", int)), "date_time": str},
    "indexed": {"date_parts": ("list", ("list", int)), "date_time": str},
}


def typed(value, spec) -> bool:
    if value is None:
        return True
    if spec is str:
        return isinstance(value, str)
    if spec is int:
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(spec, tuple):
        return isinstance(value, list) and all(typed(v, spec[1]) for v in value)
    if isinstance(spec, dict):
        return isinstance(value, dict) and all(typed(value.get(k), s) for k, s in spec.items())
    raise ValueError(spec)


def classify(body: str):
    """(status, records or None)."""
    s = body.strip()
    try:
        if s.startswith("["):
            recs = json.loads(s)
        else:
            recs = [json.loads(line) for line in body.split("\n") if line.strip()]
    except ValueError:
        return "invalid_json", None
    if not isinstance(recs, list) or not all(isinstance(r, dict) for r in recs):
        return "invalid_json", None
    if not all(typed(r.get(k), spec) for r in recs for k, spec in TYPES.items()):
        return "bad_type", recs
    return "ok", recs


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").date()
    except ValueError:
        return None


def trim(s):
    return None if s is None else s.strip(" ")


def staged(records):
    """Distinct (given, family, orcid) with the smallest organization, NULL names dropped."""
    out = {}
    for r in records:
        for a in r.get("author") or []:
            a = a or {}
            aff = a.get("affiliation") or []
            org = trim((aff[0] or {}).get("name")) if aff else None
            key = (trim(a.get("given")), trim(a.get("family")), trim(a.get("orcid")))
            if key[0] is None or key[1] is None:
                continue
            if key not in out:
                out[key] = org
            elif org is not None and (out[key] is None or org < out[key]):
                out[key] = org
    return out


def candidate(r):
    return {
        "doi": r.get("doi"),
        "uri": r.get("url"),
        "title": ",".join(t for t in (r.get("title") or []) if t is not None),
        "date_created": iso_date((r.get("created") or {}).get("date_time")),
        "date_deposited": iso_date((r.get("deposited") or {}).get("date_time")),
        "date_indexed": iso_date((r.get("indexed") or {}).get("date_time")),
    }


def tokens(text):
    return [t for t in re.split(r"[^\w]|_", text.lower()) if t]


def matches(titles, keyword):
    want = set(tokens(keyword))
    return any(t is not None and want & set(tokens(t)) for t in (titles or []))


def read_rows(path):
    return pq.read_table(path).to_pylist()
