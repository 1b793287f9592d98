"""A plain-Python statement of the officials rules, used only to check the Spark job.

It reads every archive line with the standard json module and applies the
rules line by line; it shares no code with the library.
"""

import json
import re

REASONS_ORDER = ["not_json", "no_divisions", "no_offices", "no_officials", "empty_divisions", "bad_type", "null_official", "no_country"]


def _pairs_hook(pairs):
    return pairs  # keep key order and repeats


def _obj(v):
    return isinstance(v, list) and all(isinstance(p, tuple) and len(p) == 2 for p in v) and (v == [] or isinstance(v[0], tuple))


def _get(obj, key):
    for k, v in obj:
        if k == key:
            return v
    return None


def _has(obj, key):
    return any(k == key for k, _ in obj)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text_ok(item, *fields):
    return all(isinstance(_get(item, f), str | None) for f in fields)


def _types_ok(divisions, offices, officials):
    if not _obj(divisions):
        return False
    for _, d in divisions:
        if d is not None and not (_obj(d) and _text_ok(d, "name")):
            return False
    if not isinstance(offices, list) or _obj(offices) and offices:
        return False
    for o in offices:
        if o is None:
            continue
        if not _obj(o) or not _text_ok(o, "name", "divisionId"):
            return False
        idx = _get(o, "officialIndices")
        if idx is not None and (not isinstance(idx, list) or not all(i is None or _is_int(i) for i in idx)):
            return False
    if not isinstance(officials, list) or _obj(officials) and officials:
        return False
    for p in officials:
        if p is None:
            continue
        if not _obj(p) or not _text_ok(p, "name", "party", "photoUrl"):
            return False
        for f in ("phones", "urls", "emails"):
            v = _get(p, f)
            if v is not None and (not isinstance(v, list) or not all(isinstance(x, str | None) for x in v)):
                return False
        ch = _get(p, "channels")
        if ch is not None:
            if not isinstance(ch, list):
                return False
            for c in ch:
                if c is not None and not (_obj(c) and _text_ok(c, "type", "id")):
                    return False
    return True


def reason(line):
    if line is None or not line.strip():
        return "not_json"
    try:
        doc = json.loads(line, object_pairs_hook=_pairs_hook)
    except ValueError:
        return "not_json"
    if not _obj(doc) or (doc == [] and not line.strip().startswith("{")):
        return "not_json"
    divisions, offices, officials = _get(doc, "divisions"), _get(doc, "offices"), _get(doc, "officials")
    if divisions is None:
        return "no_divisions"
    if offices is None:
        return "no_offices"
    if officials is None:
        return "no_officials"
    if _obj(divisions) and divisions == []:
        return "empty_divisions"
    if not _types_ok(divisions, offices, officials):
        return "bad_type"
    if any(p is None for p in officials):
        return "null_official"
    if "country:" not in divisions[0][0]:
        return "no_country"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _list_text(v):
    if v is None:
        return "[]"
    return "[" + ", ".join("null" if x is None else _text(x) for x in v) + "]"


def _level(ocd, level):
    i = ocd.find(level + ":")
    if i < 0:
        return None
    m = re.match(r"[A-Za-z0-9_]*", ocd[i + len(level) + 1:])
    return m.group(0) or None


def officials(line):
    if reason(line) is not None:
        return []
    doc = json.loads(line, object_pairs_hook=_pairs_hook)
    divisions, offices, people = _get(doc, "divisions"), _get(doc, "offices"), _get(doc, "officials")
    ocd, first = divisions[0]
    division = _text(_get(first, "name")) if first is not None else None
    out = []
    for pos, p in enumerate(people):
        office = "none"
        for o in offices:
            if o is not None and pos in (_get(o, "officialIndices") or []):
                office = _text(_get(o, "name"))
                break
        chans = _get(p, "channels") or []

        def channel(t):
            for c in chans:
                if c is not None and _get(c, "type") == t:
                    return _text(_get(c, "id"))
            return None

        out.append((
            ocd, _level(ocd, "country"), _level(ocd, "state"), _level(ocd, "county"), _level(ocd, "place"),
            division, office, _text(_get(p, "name")), _text(_get(p, "party")), _text(_get(p, "photoUrl")),
            _list_text(_get(p, "phones")), _list_text(_get(p, "emails")), _list_text(_get(p, "urls")),
            channel("Twitter"), channel("Facebook"), channel("YouTube"),
        ))
    return out


def _load(line):
    """The document as key/value pairs when the line is one JSON object, else None."""
    if line is None or not line.strip().startswith("{"):
        return None
    try:
        doc = json.loads(line, object_pairs_hook=_pairs_hook)
    except ValueError:
        return None
    return doc if _obj(doc) else None


def decoded(line):
    doc = _load(line)
    if doc is None:
        return None
    divisions = _get(doc, "divisions")
    ids = [k for k, _ in divisions] if _obj(divisions) else []
    offices, officials = _get(doc, "offices"), _get(doc, "officials")
    return (tuple(ids), _count(offices), _count(officials), _text(_get(doc, "kind")))


def _count(v):
    return len(v) if isinstance(v, list) and not (_obj(v) and v) else None


def division_entries(line):
    doc = _load(line)
    if doc is None:
        return []
    divisions = _get(doc, "divisions")
    if not _obj(divisions):
        return []
    out = []
    for pos, (key, d) in enumerate(divisions):
        name = _text(_get(d, "name")) if _obj(d) and d else None
        idx = _get(d, "officeIndices") if _obj(d) and d else None
        out.append((key, name, pos, len(idx) if isinstance(idx, list) else 0))
    return out


def office_entries(line):
    doc = _load(line)
    if doc is None:
        return []
    offices = _get(doc, "offices")
    if not isinstance(offices, list) or (_obj(offices) and offices):
        return []
    out = []
    for i, o in enumerate(offices):
        if o is None:
            continue
        ok = _obj(o) and o
        levels = _get(o, "levels") if ok else None
        idx = _get(o, "officialIndices") if ok else None
        out.append((
            i, _text(_get(o, "name")) if ok else None, _text(_get(o, "divisionId")) if ok else None,
            tuple(_text(x) for x in levels) if isinstance(levels, list) else (),
            len(idx) if isinstance(idx, list) else 0,
        ))
    return out


def first_key(line):
    return _get(json.loads(line, object_pairs_hook=_pairs_hook), "divisions")[0][0]


def latest(rows):
    """rows: (batch, fetched_at, value); the latest usable row per first division key."""
    best = {}
    for batch, fetched_at, value in rows:
        if reason(value) is not None:
            continue
        key = first_key(value)
        cand = (fetched_at, batch, value.encode())
        if key not in best or cand > best[key]:
            best[key] = cand
    return {k: (v[1], v[0], v[2].decode()) for k, v in best.items()}


def office_links(line):
    if reason(line) is not None:
        return []
    doc = json.loads(line, object_pairs_hook=_pairs_hook)
    ocd = _get(doc, "divisions")[0][0]
    people = _get(doc, "officials")
    out = []
    for o in _get(doc, "offices"):
        if o is None:
            continue
        seen = []
        for p in _get(o, "officialIndices") or []:
            if p is not None and 0 <= p < len(people) and p not in seen:
                seen.append(p)
        for p in seen:
            out.append((ocd, _text(_get(o, "name")), _text(_get(o, "divisionId")), _text(_get(people[p], "name")), p))
    return out


def official_contacts(line):
    """(official id, [contacts]) of every official of a usable line."""
    if reason(line) is not None:
        return []
    doc = json.loads(line, object_pairs_hook=_pairs_hook)
    key = _get(doc, "divisions")[0][0]
    out = []
    for p in _get(doc, "officials"):
        name = _text(_get(p, "name"))
        if name is None:
            continue
        oid = f"official:{key}|{name}|{_text(_get(p, 'party')) or ''}"
        contacts = [f"phone:{_text(x)}" for x in (_get(p, "phones") or []) if x is not None]
        contacts += [f"email:{_text(x).lower()}" for x in (_get(p, "emails") or []) if x is not None]
        for c in _get(p, "channels") or []:
            if c is not None and _get(c, "type") is not None and _get(c, "id") is not None:
                contacts.append(f"channel:{_text(_get(c, 'type')).lower()}|{_text(_get(c, 'id'))}")
        out.append((oid, contacts))
    return out


def civic_graph(values):
    """(entities {id: (type, min name)}, edges set) of the given usable lines."""
    names, types, edges = {}, {}, set()

    def add(eid, etype, name):
        if eid is None:
            return
        types[eid] = etype
        if name is not None and (eid not in names or names[eid] is None or name.encode() < names[eid].encode()):
            names[eid] = name
        names.setdefault(eid, None)

    for v in values:
        if reason(v) is not None:
            continue
        doc = json.loads(v, object_pairs_hook=_pairs_hook)
        divisions, offices, people = _get(doc, "divisions"), _get(doc, "offices"), _get(doc, "officials")
        key = divisions[0][0]

        def oid(p):
            name = _text(_get(p, "name"))
            return None if name is None else f"official:{key}|{name}|{_text(_get(p, 'party')) or ''}"

        for k, d in divisions:
            add(f"division:{k}", "division", _text(_get(d, "name")) if d else None)
        for p in people:
            add(oid(p), "official", _text(_get(p, "name")))
        for o in offices:
            if o is None:
                continue
            div, name = _text(_get(o, "divisionId")), _text(_get(o, "name"))
            office = None if div is None or name is None else f"office:{div}|{name}"
            add(office, "office", name)
            if office is None:
                continue
            if div is not None:
                edges.add((f"division:{div}", office, "has_office"))
            for p in _get(o, "officialIndices") or []:
                if p is not None and 0 <= p < len(people) and oid(people[p]) is not None:
                    edges.add((office, oid(people[p]), "held_by"))
    edges = {e for e in edges if e[0] in types and e[1] in types}
    return {k: (types[k], names[k]) for k in types}, edges


def official_changes(rows):
    """rows: (batch, fetched_at, value); added/removed (name, office) pairs between consecutive fetches."""
    fetches = {}
    for batch, fetched_at, value in set(rows):
        if reason(value) is None:
            fetches.setdefault(first_key(value), []).append((fetched_at, batch, value.encode(), value))
    out = []
    for key, items in fetches.items():
        items.sort(key=lambda t: t[:3])
        sets = [{(o[7], o[6]) for o in officials(v)} for *_, v in items]
        for i in range(1, len(items)):
            for name, office in sets[i] - sets[i - 1]:
                out.append((key, items[i][0], name, office, "added"))
            for name, office in sets[i - 1] - sets[i]:
                out.append((key, items[i][0], name, office, "removed"))
    return out


def canonical(line):
    """Sorted-key compact JSON of a line, or None when it is not valid JSON or repeats a key."""
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    if line is None or not line.strip():
        return None
    try:
        doc = json.loads(line, object_pairs_hook=no_repeats)
    except ValueError:
        return None
    return json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
