"""A plain-Python model of the queries, used to check the Spark jobs.

Each query is recomputed row by row from the raw tables with the standard
library (``re``, ``json``, ``xml.dom.minidom``, ``urllib``) and compared with
the Spark result.  The model is deliberately naive: it is the definition of
each query written as loops over rows, not an implementation for scale.
"""

import datetime as dt
import hashlib
import json
import math
import re
import xml.dom.minidom as md
from collections import defaultdict
from urllib.parse import unquote_plus

import duckdb


def xml_nodes(dom, path):
    steps = path.strip('/').split('/')
    want_text = steps[-1] == 'text()'
    if want_text: steps = steps[:-1]
    nodes = [dom]
    for name in steps:
        nodes = [c for n in nodes for c in n.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == name]
    def text(n): return ''.join(c.data if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE) else text(c) for c in n.childNodes)
    if want_text:
        return [c.data for n in nodes for c in n.childNodes if c.nodeType == c.TEXT_NODE]
    return [text(n) for n in nodes]


def run_model(spark, D, only=()):
    """Recompute the queries named in ``only`` (all when empty) and return mismatches.

    The result maps each checked query to a short list of differences
    (key, Spark value, model value); an empty list means an exact match.
    """
    from skysentry.plans import batch
    only = set(only)
    results = {}
    con = duckdb.connect()
    raw = con.sql(f"select seq, kafka_ts, value from '{D}/access_log.parquet'").fetchall()
    lines = {}
    for s, k, v in raw: lines[s] = (k, v)
    def parts(v): return (v or '').split('#CS#')
    def g(p, i): return p[i] if i < len(p) else ''
    def H(text):
        return hashlib.md5(text.encode('utf-8')).hexdigest().upper()
    frules = [r[0] for r in con.sql(f"select value from '{D}/filter_rules.parquet'").fetchall()]
    valid = []
    for p in frules:
        try: re.compile(p); valid.append(p)
        except re.error: pass
    def url_of(v):
        p = parts(v)
        while p and p[-1] == '': p.pop()
        return '' if len(p) < 3 else p[1]
    kept = {s: kv for s, kv in lines.items() if not any(re.fullmatch(p, url_of(kv[1])) for p in valid)}
    def check(name, expected, key=lambda r: r[0], conv=lambda r: tuple(r)):
        if only and name not in only: return
        got = {}
        for r in getattr(batch, name)(spark, D).collect():
            got[key(r)] = conv(r)
        exp = {key(r): conv(r) for r in expected} if isinstance(expected, list) else expected
        diffs = [k for k in set(got) | set(exp) if got.get(k) != exp.get(k)]
        results[name] = [(k, got.get(k), exp.get(k)) for k in diffs[:3]] + ([] if len(got) == len(exp) else [("row count", len(got), len(exp))])

    # split_log_fields
    exp = []
    for s, (k, v) in lines.items():
        p = parts(v); exp.append((s, len(p), *[g(p, i) for i in range(12)]))
    check('split_log_fields', exp)
    # validate
    exp = []
    for s, (k, v) in lines.items():
        p = parts(v); n = None if v is None else len(p)
        if v is None or v == '': st = 'null'
        elif n < 12: st = 'short'
        elif n > 12: st = 'long'
        elif not re.fullmatch(r'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d', g(p, 8)): st = 'bad_time'
        elif g(p, 6) == '': st = 'bad_ip'
        else: st = 'ok'
        exp.append((s, n, st))
    check('validate_log_lines', exp)
    # filter_urls
    check('filter_urls', [(s, url_of(v)) for s, (k, v) in kept.items()])
    # masking
    PH = r'(?:13[0-9]|145|147|15[0-35-9]|17[0-9]|180|18[5-9])[0-9]{8}'
    def mask(v, ids):
        if v is None: return None
        out = []; i = 0
        for m in re.finditer(r'[0-9]+', v):
            run = m.group(); end = m.end()
            hit = None
            if ids and len(run) == 17 and v[end:end+1] in ('X', 'x'): hit = run + v[end]; end += 1
            elif ids and len(run) in (15, 18): hit = run
            elif len(run) == 11 and re.fullmatch(PH, run): hit = run
            if hit:
                out.append(v[i:m.start()]); out.append(H(hit)); i = end
        out.append(v[i:]); return ''.join(out)
    check('mask_phones', [(s, mask(v, False)) for s, (k, v) in lines.items()])
    check('mask_national_ids', [(s, mask(v, True)) for s, (k, v) in lines.items()])
    # cookies
    def clean(c): return re.sub(r'[\x00 \t\n\x0b\f\r]', '', c)
    def cval(c, name):
        val = ''
        for piece in clean(c).split(';'):
            if '=' in piece:
                n, x = piece.split('=', 1)
                if n == name: val = x
        return val
    check('clean_cookies', [(s, clean(g(parts(v), 10))) for s, (k, v) in lines.items()])
    check('cookie_identities', [(s, cval(g(parts(v), 10), 'JSESSIONID'), cval(g(parts(v), 10), 'userId4logCookie')) for s, (k, v) in lines.items()])
    # known ips
    known = {r[0].strip().lower() for r in con.sql(f"select ip from '{D}/known_ips.parquet'").fetchall() if r[0] and r[0].strip()}
    check('flag_known_ips', [(s, g(parts(v), 6), g(parts(v), 6).strip().lower() in known and g(parts(v), 6).strip() != '') for s, (k, v) in lines.items()])
    # server counts/active
    cnt = defaultdict(int); last = {}
    for s, (k, v) in lines.items():
        p = parts(v); cnt['' if len(p) < 10 else p[9]] += 1
        t = list(p)
        while t and t[-1] == '': t.pop()
        sv, ac = ('', '') if len(t) < 12 else (t[9], t[-1])
        if sv not in last or s > last[sv][0]: last[sv] = (s, ac)
    check('server_request_counts', [(a, b) for a, b in cnt.items()])
    check('server_active_connections', [(a, b[1]) for a, b in last.items()])
    # classify
    crules = con.sql(f"select priority, url_pattern, flight_type, behavior_type from '{D}/classify_rules.parquet' order by priority desc").fetchall()
    def classify(req):
        for pr, pat, ft, bt in crules:
            if re.fullmatch(pat, req): return ft, bt
        return -1, -1
    cls = {s: classify(g(parts(v), 1)) for s, (k, v) in kept.items()}
    check('classify_requests', [(s, *cls[s]) for s in kept])
    prules = con.sql(f"select id, behavior_type, url_pattern, method, priority from '{D}/parse_rules.parquet' order by priority desc").fetchall()
    def match(s, v):
        p = parts(v)
        for rid, bt, pat, meth, pr in prules:
            if meth.lower() == g(p, 2).lower() and bt == cls[s][1] and re.fullmatch(pat, g(p, 1)): return rid
        return None
    check('match_parse_rule', [(s, match(s, v)) for s, (k, v) in kept.items()])
    # referrer
    def ndates(r): return len(re.findall(r'[0-9]{4}-[0-9]{2}-[0-9]{2}', r))
    check('trip_type_from_referrer', [(s, ndates(g(parts(v), 5)), {1: 0, 2: 1}.get(ndates(g(parts(v), 5)), -1)) for s, (k, v) in kept.items()])
    # trip from xml
    def doc_of(b):
        i = b.find('<page>')
        if i < 0: return None
        j = b.find('</page>', i)
        return b[i:j+7] if j >= 0 else b[i:]
    def seg(b):
        d = doc_of(b)
        if d is None: return -1
        try: dom = md.parseString(d)
        except Exception: return -1
        els = dom.getElementsByTagName('SEGTYPE')
        if not els: return -1
        t = ''.join(n.data for n in els[0].childNodes if n.nodeType == n.TEXT_NODE).strip()
        return {'S': 0, 'R': 1}.get(t, -1)
    check('trip_type_from_xml', [(s, seg(g(parts(v), 4))) for s, (k, v) in kept.items() if g(parts(v), 4) != ''])
    # late arrivals
    exp = []
    for s, (k, v) in lines.items():
        tt = g(parts(v), 8)
        try: t = dt.datetime.strptime(tt, '%Y-%m-%dT%H:%M:%S%z')
        except ValueError: continue
        late = int((k - t).total_seconds())
        if late > 300: exp.append((s, late))
    check('late_arrivals', exp, conv=lambda r: (r[0], r[-1]))
    # dedupe redeliveries
    exp = []
    byv = defaultdict(list)
    for s, (k, v) in lines.items(): byv[v].append((s, k))
    for v, rows in byv.items():
        rows.sort()
        for i, (s, k) in enumerate(rows):
            if v is None or v == '' or not any(s2 < s and (k - k2).total_seconds() <= 60 for s2, k2 in rows[:i]):
                exp.append((s,))
    check('dedupe_redeliveries', exp, conv=lambda r: (r[0],))
    # json attributes
    exp = []
    for s, (k, v) in lines.items():
        b = g(parts(v), 4)
        if b.lstrip()[:1] != '{': continue
        try: obj = json.loads(b)
        except Exception: continue
        if not isinstance(obj, dict): continue
        for n, x in obj.items():
            val = None if x is None else (x if isinstance(x, str) else (str(x).lower() if isinstance(x, bool) else json.dumps(x, separators=(',', ':'), ensure_ascii=False) if isinstance(x, (list, dict)) else str(x)))
            exp.append(((s, n), val))
    check('json_attributes', {k: v for k, v in exp}, key=lambda r: (r[0], r[1]), conv=lambda r: r[2])

    # ---- payload extraction
    PR = {}
    for r in con.sql(f"select * from '{D}/parse_rules.parquet'").fetchall():
        cols = [c[0] for c in con.sql(f"describe select * from '{D}/parse_rules.parquet'").fetchall()]
        d = dict(zip(cols, r)); PR[d['id']] = d
    rule_of = {s: match(s, v) for s, (k, v) in kept.items()}
    SF = ["dep_city", "arr_city", "flight_date", "adult_num", "child_num", "infant_num", "country"]
    def counted(text):
        out = []
        for piece in text.split('&'):
            if '=' not in piece: continue
            kv = piece.split('=', 2)
            if len(kv) >= 2 and kv[1] != '': out.append((kv[0], kv[1]))
        return out
    def lastp(ps, name):
        val = None
        for n, x in ps:
            if n == name: val = x
        return val
    def fdecode(x):
        if re.search(r'%(?![0-9A-Fa-f]{2})', x): return None
        try:
            return unquote_plus(x, encoding='utf-8', errors='replace')
        except Exception: return None
    def tointm1(x):
        return int(x) if x is not None and re.fullmatch(r'[+-]?[0-9]+', x) else -1
    def jpath(obj, path):
        # supports $.a.b, $.a[0], $.a[*].b
        if not path: return []
        toks = re.findall(r'\.([A-Za-z0-9_]+)|\[(\*|[0-9]+)\]', path[1:])
        cur = [obj]
        for name, idx in toks:
            nxt = []
            for c in cur:
                if name:
                    if isinstance(c, dict) and name in c: nxt.append(c[name])
                elif idx == '*':
                    if isinstance(c, list): nxt.extend(c)
                else:
                    if isinstance(c, list) and int(idx) < len(c): nxt.append(c[int(idx)])
            cur = nxt
        return cur
    def jtext(x):
        if x is None: return ''
        if isinstance(x, str): return x
        if isinstance(x, bool): return str(x).lower()
        if isinstance(x, (dict, list)): return json.dumps(x, separators=(',', ':'))
        return str(x)
    def jscalar(obj, path):
        m = jpath(obj, path)
        return jtext(m[0]) if len(m) == 1 else ('' if not m else json.dumps(m, separators=(',', ':')))
    def search_of(fmt, r, p):
        sel = r['selectors']
        if fmt in ('get', 'form'):
            if fmt == 'get':
                req = g(p, 1); q = req.split('?', 2)[1] if '?' in req else ''
                ps = counted(q) if '?' in req else []
            else:
                ps = [(n, fdecode(x)) for n, x in counted(g(p, 4))]
                if any(x is None for n, x in ps): return tuple([''] * 7 + [-1, True, True])
            vals = [(lastp(ps, sel.get(f) or '') if sel.get(f) else '') or '' for f in SF]
            tt = tointm1(lastp(ps, sel['travel_type'])) if sel.get('travel_type') else -1
            return tuple(vals + [tt, len(ps) == 0, False])
        if fmt in ('form_json', 'json'):
            text = lastp([(n, fdecode(x)) for n, x in counted(g(p, 4))], r['form_field']) if fmt == 'form_json' else g(p, 4)
            try: obj = json.loads(text)
            except Exception: return tuple([''] * 7 + [-1, True, True])
            return tuple([jscalar(obj, sel.get(f) or '') if sel.get(f) else '' for f in SF] + [-1, False, False])
        if fmt == 'xml':
            d = doc_of(g(p, 4))
            try: dom = md.parseString(d)
            except Exception: return tuple([''] * 7 + [-1, True, True])
            def xs(path):
                if not path: return ''
                if path.endswith('/text()'):
                    texts = xml_nodes(dom, path)
                    return texts[0].strip() if texts else ''
                node = dom
                for name in path.strip('/').split('/'):
                    kids = [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == name]
                    if not kids: return ''
                    node = kids[0]
                def text(n): return ''.join(c.data if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE) else text(c) for c in n.childNodes)
                return text(node).strip()
            vals = [xs(sel.get(f) or '') for f in SF]
            tt = {'S': 0, 'R': 1}.get(xs(sel.get('travel_type') or ''), -1)
            return tuple(vals + [tt, False, False])
    def in_fmt(fmt, r, p):
        m, ct, body = g(p, 2).lower(), g(p, 3).lower(), g(p, 4)
        if fmt == 'get': return m == 'get' and r['is_normal_get']
        if fmt == 'form': return m == 'post' and r['is_normal_form']
        if fmt == 'form_json': return m == 'post' and r['is_json'] and r['form_field'] != ''
        if fmt == 'xml': return m == 'post' and ct == 'text/xml' and body != '' and r['is_text_xml'] and r['is_xml']
        if fmt == 'json': return m == 'post' and ct == 'application/json' and body != '' and r['is_application_json'] and r['is_json'] and not r['is_normal_form']
    for fmt in ['get', 'form', 'form_json', 'json', 'xml']:
        exp = []
        for s, (k, v) in kept.items():
            rid = rule_of[s]
            if rid is None or not in_fmt(fmt, PR[rid], parts(v)): continue
            row = search_of(fmt, PR[rid], parts(v))
            if fmt == 'get': row = row[:-1]
            exp.append((s, rid) + row)
        check('searches_from_' + fmt, exp)
    exp = []
    for s, (k, v) in kept.items():
        if cls[s][1] != 0: continue
        p = parts(v); rid = rule_of[s]; row = None
        if rid is not None:
            for fmt in ['get', 'form', 'form_json', 'xml', 'json']:
                if in_fmt(fmt, PR[rid], p): row = search_of(fmt, PR[rid], p); break
        nd = ndates(g(p, 5)); rt = {1: 0, 2: 1}.get(nd, -1)
        if row is None: exp.append((s, rid, True, False, PR[rid]['flight_type'] if rid else -1, rt, g(p, 6), g(p, 8)) + tuple([''] * 7))
        else: exp.append((s, rid, row[8], row[9], PR[rid]['flight_type'], row[7] if row[7] in (0, 1) else rt, g(p, 6), g(p, 8)) + row[:7])
    check('extract_searches', exp)
    # ---- sessions
    base = []
    crit = [r[0] for r in con.sql(f"select url_pattern from '{D}/critical_pages.parquet'").fetchall()]
    for s, (k, v) in kept.items():
        p = parts(v)
        if not re.fullmatch(r'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d', g(p, 8)): continue
        t = dt.datetime.strptime(g(p, 8), '%Y-%m-%dT%H:%M:%S%z')
        base.append((g(p, 6), int(t.timestamp()), any(re.fullmatch(c, g(p, 1)) for c in crit), t.astimezone(dt.timezone.utc).date(), s))
    byip = defaultdict(list)
    for ip, ts, c, day, s in base: byip[ip].append((ts, c))
    exp = []
    for ip, rows in byip.items():
        rows.sort(); cur = None
        for ts, c in rows:
            if cur is None or ts - cur[1] > 1800:
                if cur: exp.append((ip, cur[0], cur[1], cur[2], cur[3]))
                cur = [ts, ts, 0, 0]
            cur[1] = ts; cur[2] += 1; cur[3] += int(c)
        exp.append((ip, cur[0], cur[1], cur[2], cur[3]))
    check('client_sessions', exp, key=lambda r: (r[0], int(r[1].replace(tzinfo=dt.timezone.utc).timestamp()) if hasattr(r[1], 'year') else r[1]),
          conv=lambda r: (r[0], int(r[1].replace(tzinfo=dt.timezone.utc).timestamp()) if hasattr(r[1], 'year') else r[1], int(r[2].replace(tzinfo=dt.timezone.utc).timestamp()) if hasattr(r[2], 'year') else r[2], r[3], r[4]))
    # ---- top ips, look to book
    req = defaultdict(int); lb = defaultdict(lambda: [0, 0])
    for ip, ts, c, day, s in base:
        req[(day, ip)] += 1
        b = cls[s][1]
        if b == 0: lb[(day, ip)][0] += 1
        if b == 1: lb[(day, ip)][1] += 1
    exp = []
    byday = defaultdict(list)
    for (day, ip), n in req.items(): byday[day].append((-n, ip))
    for day, rows in byday.items():
        for i, (nn, ip) in enumerate(sorted(rows)[:10]): exp.append(((day, i + 1), (ip, -nn)))
    check('top_crawler_ips', dict(exp), key=lambda r: (r[0], r[1]), conv=lambda r: (r[2], r[3]))
    check('look_to_book_ratio', {k: (v[0], v[1], (v[0] / v[1]) if v[1] else None) for k, v in ((k, lb[k]) for k in req)}, key=lambda r: (r[0], r[1]), conv=lambda r: (r[2], r[3], r[4]))

    BS = ["user_id", "guest_id", "contact_name", "contact_phone"]
    BL = ["passenger_name", "passenger_type", "id_type", "id_number", "dep_city", "arr_city", "flight_date", "flight_no", "cabin"]
    def jlist(obj, path):
        if not path: return []
        return [jtext(x) for x in jpath(obj, path)]
    def booking_json(text, r):
        sel = r['selectors']
        try: obj = json.loads(text.replace(chr(92) + 'x22', '"'))
        except Exception: return tuple([''] * 4 + [[]] * 9 + [True])
        sc = [jscalar(obj, sel.get(f) or '') if sel.get(f) else '' for f in BS]
        li = {f: jlist(obj, sel.get(f) or '') for f in BL}
        if sel.get('family_name'):
            fam = jlist(obj, sel['family_name']); giv = li['passenger_name']
            n = max(len(fam), len(giv))
            li['passenger_name'] = [(fam[i] if i < len(fam) else '') + (giv[i] if i < len(giv) else '') for i in range(n)]
        return tuple(sc + [li[f] for f in BL] + [False])
    def booking_xml(body, r):
        sel = r['selectors']; d = doc_of(body)
        try: dom = md.parseString(d)
        except Exception: return tuple([''] * 4 + [[]] * 9 + [True])
        sc = []
        for f in BS:
            path = sel.get(f) or ''
            val = (xml_nodes(dom, path)[:1] or [''])[0].strip() if path else ''
            if f == 'contact_name': val = val.split('|')[0]
            if f == 'contact_phone': val = val.split('/')[0]
            sc.append(val)
        return tuple(sc + [xml_nodes(dom, sel.get(f)) if sel.get(f) else [] for f in BL] + [False])
    def b_in(fmt, r, p):
        ct, body = g(p, 3).lower(), g(p, 4)
        if fmt == 'xml': return ct == 'text/xml' and body != '' and r['is_text_xml'] and r['is_xml']
        if fmt == 'json': return ct == 'application/json' and body != '' and r['is_application_json'] and r['is_json'] and not r['is_normal_form']
        if fmt == 'form_json': return r['is_json'] and not r['is_normal_form'] and not r['is_application_json'] and r['form_field'] != ''
    def booking_of(fmt, r, p):
        if fmt == 'json': return booking_json(g(p, 4), r)
        if fmt == 'xml': return booking_xml(g(p, 4), r)
        raw = lastp([(n, fdecode(x)) for n, x in counted(g(p, 4))], r['form_field'])
        if raw is None: return tuple([''] * 4 + [[]] * 9 + [True])
        if raw.startswith('[') and raw.endswith(']') and len(raw) >= 2: raw = raw[1:-1]
        return booking_json(raw, r)
    for fmt in ['json', 'form_json', 'xml']:
        exp = []
        for s, (k, v) in kept.items():
            rid = rule_of[s]
            if rid is None or not b_in(fmt, PR[rid], parts(v)): continue
            exp.append((s, rid) + booking_of(fmt, PR[rid], parts(v)))
        check('bookings_from_' + fmt, exp, conv=lambda r: tuple(list(x) if isinstance(x, list) else x for x in r))
    def hne(x): return x if x in ('', None) else H(x)
    exp = []; pseudo = []
    for s, (k, v) in kept.items():
        if cls[s][1] != 1: continue
        p = parts(v); rid = rule_of[s]; row = None
        if rid is not None:
            for fmt in ['xml', 'json', 'form_json']:
                if b_in(fmt, PR[rid], p): row = booking_of(fmt, PR[rid], p); break
        nd = ndates(g(p, 5)); rt = {1: 0, 2: 1}.get(nd, -1)
        ft = PR[rid]['flight_type'] if rid and PR[rid]['flight_type'] in (0, 1) else -1
        if row is None:
            exp.append((s, rid, True, False, ft, rt, g(p, 6), g(p, 8)) + tuple([''] * 4 + [[]] * 9)); pseudo.append((s, '', '', []))
        else:
            sc = list(row[:4]); li = [list(x) for x in row[4:13]]
            pseudo.append((s, hne(sc[3]), hne(sc[1]), [hne(x) for x in li[3]]))
            sc[1] = hne(sc[1]); sc[3] = hne(sc[3]); li[3] = [hne(x) for x in li[3]]
            exp.append((s, rid, row[13], row[13], ft, rt, g(p, 6), g(p, 8)) + tuple(sc + li))
    check('extract_bookings', exp, conv=lambda r: tuple(list(x) if isinstance(x, list) else x for x in r))
    check('pseudonymise_bookings', pseudo, conv=lambda r: tuple(list(x) if isinstance(x, list) else x for x in r))
    # request parameters
    def esc_decode(x):
        out = []; i = 0
        units = []
        while i < len(x):
            if x[i] == '%':
                m = re.match(r'%u([0-9A-Fa-f]{4})', x[i:])
                if m: units.append(int(m.group(1), 16)); i += 6; continue
                m = re.match(r'%([0-9A-Fa-f]{2})', x[i:])
                if m: units.append(int(m.group(1), 16)); i += 3; continue
                return None
            for u in x[i].encode('utf-16-be').hex():
                pass
            b = x[i].encode('utf-16-be'); units.extend(int.from_bytes(b[j:j+2], 'big') for j in range(0, len(b), 2)); i += 1
        try: return b''.join(u.to_bytes(2, 'big') for u in units).decode('utf-16-be')
        except UnicodeDecodeError: return None
    exp = []
    for s, (k, v) in lines.items():
        p = parts(v); req_ = g(p, 1)
        srcs = []
        if '?' in req_: srcs.append(('query', req_.split('?', 2)[1]))
        if g(p, 3).lower().startswith('application/x-www-form-urlencoded'): srcs.append(('body', g(p, 4)))
        for src, text in srcs:
            for pos, piece in enumerate(text.split('&')):
                if '=' not in piece: continue
                kv = piece.split('=', 2); raw_ = kv[1]
                val = fdecode(raw_) if src == 'body' else esc_decode(raw_)
                exp.append(((s, src, pos), (kv[0], raw_, val)))
    check('request_parameters', dict(exp), key=lambda r: (r[0], r[1], r[2]), conv=lambda r: (r[3], r[4], r[5]))
    # linkage
    parent = {}
    def find(x):
        while parent[x] != x: parent[x] = parent[parent[x]]; x = parent[x]
        return x
    tok = defaultdict(set)
    for s, (k, v) in kept.items():
        p = parts(v); ip = g(p, 6); parent.setdefault(ip, ip)
        sid, uid = cval(g(p, 10), 'JSESSIONID'), cval(g(p, 10), 'userId4logCookie')
        if sid: tok['s:' + sid].add(ip)
        if uid: tok['u:' + uid].add(ip)
    for t, ips in tok.items():
        ips = list(ips)
        for other in ips[1:]:
            a, b = find(ips[0]), find(other)
            if a != b: parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for ip in parent: groups[find(ip)].append(ip)
    exp = []
    for root, ips in groups.items():
        for ip in ips: exp.append((ip, min(ips), len(ips)))
    check('ip_linkage_components', exp)

    # link snapshot
    import math
    snap = batch.link_snapshot(spark, D).collect()
    if not only or 'link_snapshot' in only:
        val = json.loads(snap[0]['value'])
        key_ms = int(dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
        results['link_snapshot'] = [x for x, ok in [
            ('key', snap[0]['key'] == 'CSANTI_MONITOR_LP' + str(key_ms)),
            ('counts', val['serversCountMap'] == dict(cnt)),
            ('active', val['activeNumMap'] == {a: b[1] for a, b in last.items()}),
            ('ttl', snap[0]['ttl_s'] == 86400)] if not ok]
    # route search demand
    exp = defaultdict(lambda: [0, set()])
    for s, (k, v) in kept.items():
        if cls[s][1] != 0: continue
        p = parts(v); rid = rule_of[s]; row = None
        if rid is None: continue
        for fmt in ['get', 'form', 'form_json', 'xml', 'json']:
            if in_fmt(fmt, PR[rid], p): row = search_of(fmt, PR[rid], p); break
        if row is None or row[8] or not row[0] or not row[1]: continue
        if not re.fullmatch(r'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d', g(p, 8)): continue
        day = dt.datetime.strptime(g(p, 8), '%Y-%m-%dT%H:%M:%S%z').astimezone(dt.timezone.utc).date()
        e = exp[(day, row[0], row[1])]; e[0] += 1; e[1].add(g(p, 6))
    check('route_search_demand', {k: (v[0], len(v[1])) for k, v in exp.items()}, key=lambda r: (r[0], r[1], r[2]), conv=lambda r: (r[3], r[4]))
    # xml attributes
    exp = {}
    for s, (k, v) in lines.items():
        b = g(parts(v), 4)
        if '<page>' not in b: continue
        try: dom = md.parseString(doc_of(b))
        except Exception: continue
        for name, path in [('id', '/page/ORDER/PSG/IDNO/text()'), ('flight', '/page/ORDER/SEG/FLTNO/text()')]:
            for i, t in enumerate(xml_nodes(dom, path)): exp[(s, f'{name}{i}')] = t
    check('xml_attributes', exp, key=lambda r: (r[0], r[1]), conv=lambda r: r[2])
    # preprocess metrics
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for s, (k, v) in lines.items():
        h = k.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        e = exp[h]; e[0] += 1
        if s not in kept: e[1] += 1; continue
        b = cls[s][1]; p = parts(v); rid = rule_of[s]
        if b == 0:
            e[2] += 1; row = None
            if rid:
                for fmt in ['get', 'form', 'form_json', 'xml', 'json']:
                    if in_fmt(fmt, PR[rid], p): row = search_of(fmt, PR[rid], p); break
            if row is not None and len(row) > 9 and row[9]: e[4] += 1
        if b == 1:
            e[3] += 1; row = None
            if rid:
                for fmt in ['xml', 'json', 'form_json']:
                    if b_in(fmt, PR[rid], p): row = booking_of(fmt, PR[rid], p); break
            if row is not None and row[13]: e[4] += 1
    check('preprocess_metrics', {k: tuple(v) for k, v in exp.items()}, key=lambda r: r[0].replace(tzinfo=None) if r[0].tzinfo else r[0], conv=lambda r: tuple(r[1:]))
    # approx: distinct clients per hour/server, ua per day-ip
    exact = defaultdict(set)
    for s, (k, v) in lines.items():
        p = parts(v)
        try: t = dt.datetime.strptime(g(p, 8), '%Y-%m-%dT%H:%M:%S%z')
        except ValueError: continue
        exact[(t.astimezone(dt.timezone.utc).replace(minute=0, second=0, tzinfo=None), g(p, 9))].add(g(p, 6))
    got = {(r[0], r[1]): r[2] for r in batch.hourly_distinct_clients_approx(spark, D).collect()}
    bad = [k for k in exact if k not in got or abs(got[k] - len(exact[k])) > max(1, 0.05 * len(exact[k]))]
    results['hourly_distinct_clients_approx'] = bad[:3]
    q = {(r[0]): (r[1], r[2], r[3]) for r in batch.request_rate_quantiles(spark, D).collect()}
    byday = defaultdict(list)
    for (day, ip), n in req.items(): byday[day].append(n)
    badq = 0
    for day, vals in byday.items():
        vals.sort(); n = len(vals)
        for qi, target in zip(q[day], (0.5, 0.9, 0.99)):
            tr = math.ceil(target * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == qi]
            if not ranks or min(abs(r - tr) for r in ranks) > 0.01 * n + 1: badq += 1
    results['request_rate_quantiles'] = [badq] if badq else []

    # structure_requests core columns
    known = {r[0].strip().lower() for r in con.sql(f"select ip from '{D}/known_ips.parquet'").fetchall() if r[0] and r[0].strip()}
    exp = {}
    for s, (k, v) in kept.items():
        p = parts(v); rid = rule_of[s]; b = cls[s][1]
        srow = brow = None
        if b == 0:
            srow = ('none',)
            if rid:
                for fmt in ['get', 'form', 'form_json', 'xml', 'json']:
                    if in_fmt(fmt, PR[rid], p): srow = search_of(fmt, PR[rid], p); break
        if b == 1:
            brow = ('none',)
            if rid:
                for fmt in ['xml', 'json', 'form_json']:
                    if b_in(fmt, PR[rid], p): brow = booking_of(fmt, PR[rid], p); break
        rt = {1: 0, 2: 1}.get(ndates(g(p, 5)), -1)
        has_s = srow is not None and srow != ('none',) and not srow[8]
        has_b = brow is not None and brow != ('none',) and not brow[13]
        rf = PR[rid]['flight_type'] if rid else None
        if b == 0 and rf in (0, 1): ft = rf
        elif b == 1 and rf in (0, 1): ft = rf
        else: ft = cls[s][0]
        if srow is not None:
            travel = srow[7] if srow != ('none',) and srow[7] in (0, 1) else rt
        else: travel = rt
        if has_s: core = (srow[2], srow[0], srow[1])
        elif has_b: core = ((brow[10] or [''])[0], (brow[8] or [''])[0], (brow[9] or [''])[0])
        else: core = ('', '', '')
        ip = g(p, 6)
        exp[s] = (g(p, 2), mask(g(p, 1), True), ip, g(p, 7), g(p, 8), g(p, 9), ip.strip().lower() in known and ip.strip() != '',
                  ft, b, travel) + core + (cval(g(p, 10), 'JSESSIONID'), cval(g(p, 10), 'userId4logCookie'), mask(g(p, 5), True), has_s, has_b)
    check('structure_requests', exp, key=lambda r: r[0], conv=lambda r: tuple(r[1:19]))
    # mask_log_archive
    exp = {}
    for s, (k, v) in kept.items():
        p = parts(v)
        try: t = dt.datetime.strptime(g(p, 8), '%Y-%m-%dT%H:%M:%S%z')
        except ValueError: t = k
        loc = t.astimezone(dt.timezone.utc) + dt.timedelta(hours=8)
        exp[s] = (loc.strftime('%Y-%m-%d'), loc.strftime('%H'), mask(v, True))
    check('mask_log_archive', exp, key=lambda r: r[0], conv=lambda r: tuple(r[1:]))
    wh = defaultdict(int)
    for s, k, v in raw:
        loc = k.astimezone(dt.timezone.utc) + dt.timedelta(hours=8)
        wh[(s, loc.strftime('%Y-%m-%d'), loc.strftime('%H'))] += 1
    if not only or 'write_hourly' in only:
        gw = defaultdict(int)
        for r in batch.write_hourly(spark, D).collect(): gw[(r['seq'], r['dt'], r['hour'])] += 1
        results['write_hourly'] = [] if dict(gw) == dict(wh) else ['rows differ']

    return results
