"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is one SELECT over the landed tables registered as views under their own
names (``complaint_records``, ``feed_files``, ``load_runs``, ``field_contracts``,
``search_requests``, ``embeddings``). The statements are written from the job definitions,
independently of the Spark code, and the tests compare both. Timestamps come out as UTC
wall-clock values.
"""

from __future__ import annotations

# White space as Python's str.strip() defines it, as literal characters for trim().
_WS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

_FIELDS = [
    "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company_public_response", "company", "state",
    "zip_code", "tags", "consumer_consent_provided", "submitted_via",
    "date_sent_to_company", "company_response_to_consumer", "timely_response",
    "consumer_disputed", "complaint_id",
]
_VALUES = "[" + ", ".join(_FIELDS + ["rating"]) + "]"


def _strip(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def parse_ts(x: str) -> str:
    """SQL for the free-form received-date reading, as a UTC timestamp."""
    s = _strip(x)
    z = f"replace({s}, 'Z', '')"
    d = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    us = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    hms = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
    iso = (
        r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
        r"([+-][0-9]{2}:[0-9]{2})?)?$"
    )

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{iso}', {i})"

    def nz(e: str) -> str:
        return f"CASE WHEN {e} = '' THEN '00' ELSE {e} END"

    iso_text = (
        f"{g(1)} || ' ' || {nz(g(2))} || ':' || {nz(g(3))} || ':' || {nz(g(4))}"
        f" || CASE WHEN {g(5)} = '' THEN '' ELSE '.' || {g(5)} END"
        f" || CASE WHEN {g(6)} = '' THEN '+00:00' ELSE {g(6)} END"
    )
    space = r"[\s]+"
    return f"""coalesce(
      CASE WHEN regexp_full_match({z}, '{d}{space}{hms}') THEN try_strptime(regexp_replace({z}, '{space}', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match({z}, '{d}') THEN try_strptime({z}, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match({z}, '{us}{space}[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime(regexp_replace({z}, '{space}', ' ', 'g'), '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match({z}, '{us}') THEN try_strptime({z}, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match({z}, '{d}[Tt]{hms}') THEN try_strptime(upper({z}), '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match({z}, '{d}[Tt]{hms}[.][0-9]{{1,6}}') THEN try_strptime(upper({z}), '%Y-%m-%dT%H:%M:%S.%f') END,
      CASE WHEN regexp_matches({s}, '{iso}') THEN (try_cast({iso_text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END
    )"""


def parse_rating(x: str) -> str:
    s = _strip(x)
    dg = r"[0-9](?:_?[0-9])*"
    num = rf"[+-]?(?:{dg}(?:\.(?:{dg})?)?|\.{dg})(?:[eE][+-]?{dg})?"
    return f"""CASE
      WHEN regexp_full_match({s}, '{num}') THEN try_cast(replace({s}, '_', '') AS DOUBLE)
      WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN 'nan'::DOUBLE
      WHEN regexp_full_match(lower({s}), '[+]?(inf|infinity)') THEN 'inf'::DOUBLE
      WHEN regexp_full_match(lower({s}), '-(inf|infinity)') THEN '-inf'::DOUBLE
    END"""


# Header matching: one row per file, contract and canonical field with the matched position.
_MAPPED = f"""
mapped AS (
  SELECT f.file_name, c.contract, c.canonical, c.position AS field_position, c.required,
         (SELECT h.i FROM (SELECT unnest(c.candidates) AS cand, generate_subscripts(c.candidates, 1) AS ci) k
                      JOIN (SELECT unnest(f.header) AS hv, generate_subscripts(f.header, 1) AS i) h
                        ON lower({_strip('h.hv')}) = lower(k.cand)
          ORDER BY k.ci, h.i LIMIT 1) AS pos
  FROM feed_files f, (SELECT DISTINCT * FROM field_contracts) c
)"""

HEADER_MAPPING = f"""
WITH {_MAPPED.strip()}
SELECT m.file_name, m.contract, m.canonical, f.header[m.pos] AS header, m.pos::INTEGER AS position
FROM mapped m JOIN feed_files f USING (file_name)
"""

TIMESTAMP_NORMALISATION = f"""
SELECT file_name, record_no, {parse_ts('date_received')} AS created_at FROM complaint_records
"""

LENIENT_RATING_PARSE = f"""
SELECT file_name, record_no, rating AS rating_text, {parse_rating('rating')} AS rating
FROM complaint_records WHERE rating IS NOT NULL
"""

def _slug(name: str) -> str:
    return "e_" + name.lower().replace("-", "_").replace(" ", "_")


def _exact(header: str, name: str) -> str:
    """Field under the last header exactly equal to ``name`` (positions come from ``fpos``)."""
    if header.startswith("v."):
        return f"v.v[v.{_slug(name)}]"
    return f"v[{_slug(name)}]"


_EXACT_NAMES = ["Product", "Sub-product", "Issue", "Sub-issue", "Company", "State", "Submitted via"]
_FPOS = "fpos AS (SELECT file_name, " + ", ".join(
    f"(SELECT max(i) FROM (SELECT unnest(header) AS h, generate_subscripts(header, 1) AS i) WHERE h = '{n}') AS {_slug(n)}"
    for n in _EXACT_NAMES
) + " FROM feed_files)"
_ECOLS = ", ".join(_slug(n) for n in _EXACT_NAMES)


# Records under every contract with the six coerced values and the validation errors.
_COERCED = f"""
{_MAPPED.strip()},
{_FPOS},
plan AS (
  SELECT file_name, contract,
         max(pos) FILTER (WHERE canonical = 'feedback_id') AS p_fid,
         max(pos) FILTER (WHERE canonical = 'created_at') AS p_ts,
         max(pos) FILTER (WHERE canonical = 'user_id') AS p_uid,
         max(pos) FILTER (WHERE canonical = 'channel') AS p_ch,
         max(pos) FILTER (WHERE canonical = 'rating') AS p_rt,
         max(pos) FILTER (WHERE canonical = 'text') AS p_tx
  FROM mapped GROUP BY file_name, contract
),
req AS (
  SELECT contract, list(canonical ORDER BY position) AS required_fields
  FROM (SELECT DISTINCT * FROM field_contracts) WHERE required GROUP BY contract
),
vals AS (
  SELECT r.file_name, r.record_no, p.contract, {_VALUES} AS v, f.header,
         p.p_fid, p.p_ts, p.p_uid, p.p_ch, p.p_rt, p.p_tx, {_ECOLS}
  FROM complaint_records r JOIN plan p USING (file_name) JOIN feed_files f USING (file_name)
       JOIN fpos USING (file_name)
),
coerced AS (
  SELECT file_name, record_no, contract, header, v, {_ECOLS},
         nullif(v[p_fid], '') AS feedback_id,
         v[p_ts] AS raw_ts,
         {parse_ts('v[p_ts]')} AS created_at,
         nullif(v[p_uid], '') AS user_id,
         nullif(v[p_ch], '') AS channel,
         {parse_rating('v[p_rt]')} AS rating,
         nullif(v[p_tx], '') AS text
  FROM vals
),
validated AS (
  SELECT c.*,
         list_concat(
           CASE WHEN raw_ts IS NOT NULL AND created_at IS NULL THEN ['created_at_parse_fail'] ELSE [] END,
           coalesce(list_transform(
             list_filter(q.required_fields, lambda x: CASE x
               WHEN 'feedback_id' THEN feedback_id IS NULL WHEN 'created_at' THEN created_at IS NULL
               WHEN 'user_id' THEN user_id IS NULL WHEN 'channel' THEN channel IS NULL
               WHEN 'rating' THEN rating IS NULL WHEN 'text' THEN text IS NULL END),
             lambda x: 'required_missing:' || x), [])
         ) AS errors
  FROM coerced c LEFT JOIN req q USING (contract)
)"""

RECORD_COERCION = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract, feedback_id, created_at, user_id, channel, rating, text FROM coerced
"""

RECORD_VALIDATION = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract, errors, len(errors) = 0 AS accepted FROM validated
"""

ACCEPT_REJECT_ROUTING = f"""
WITH {_COERCED.strip()}
SELECT file_name, contract, count(*) AS records_in,
       count(*) FILTER (WHERE len(errors) = 0) AS accepted,
       count(*) FILTER (WHERE len(errors) > 0) AS rejected
FROM validated GROUP BY file_name, contract
"""

REJECT_REASON_SUMMARY = f"""
WITH {_COERCED.strip()}
SELECT file_name, contract, array_to_string(errors, ',') AS reason, count(*) AS n
FROM validated WHERE len(errors) > 0 GROUP BY ALL
"""

NARRATIVE_FLAG = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract, coalesce({_strip('text')} <> '', false) AS has_text FROM coerced
"""

NARRATIVE_SPLIT = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract,
       CASE WHEN text IS NOT NULL AND trim(text, ' ') <> '' THEN 'textual' ELSE 'nontextual' END AS side
FROM validated WHERE len(errors) = 0
"""


_SUMMARY_PARTS = ["Product", "Sub-product", "Issue", "Sub-issue", "Company", "State", "Submitted via"]

SYNTHETIC_SUMMARY = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract,
       nullif(concat_ws(', ', {", ".join(f"CASE WHEN {_exact('header', n)} <> '' THEN '{n}=' || {_exact('header', n)} END" for n in _SUMMARY_PARTS)}), '') AS summary
FROM coerced WHERE NOT coalesce({_strip('text')} <> '', false)
"""

ATTRIBUTE_FALLBACK = f"""
WITH {_FPOS},
vals AS (
  SELECT r.file_name, r.record_no, {_VALUES} AS v, {_ECOLS}
  FROM complaint_records r JOIN fpos USING (file_name)
)
SELECT file_name, record_no,
       {_exact('header', 'Company')} AS company,
       coalesce({_exact('header', 'Product')}, {_exact('header', 'Sub-product')}) AS product,
       coalesce({_exact('header', 'Issue')}, {_exact('header', 'Sub-issue')}) AS issue
FROM vals
"""

_UTC_TEXT = (
    "strftime({t}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({t}) % 1000000 = 0 THEN '' "
    "ELSE '.' || rtrim(lpad((microsecond({t}) % 1000000)::VARCHAR, 6, '0'), '0') END || '+00'"
)


def _ts_text(t: str) -> str:
    return _UTC_TEXT.format(t=t)


TEXTUAL_KEY = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract,
       sha256(coalesce(text, '') || '|' || coalesce({_ts_text('created_at')}, '') || '|' || coalesce(user_id, '')
              || '|' || coalesce(feedback_id, '') || '|' || coalesce({_exact('header', 'Company')}, '')) AS feedback_key
FROM validated WHERE len(errors) = 0 AND text IS NOT NULL AND trim(text, ' ') <> ''
"""

NONTEXTUAL_KEY = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no, contract,
       sha256(coalesce({_ts_text('created_at')}, '') || '|' || coalesce(user_id, '') || '|' || coalesce(feedback_id, '')
              || '|' || coalesce({_exact('header', 'Company')}, '') || '|' || coalesce({_exact('header', 'Product')}, '')) AS feedback_key
FROM validated WHERE len(errors) = 0 AND NOT (text IS NOT NULL AND trim(text, ' ') <> '')
"""

BULK_PROJECTION = f"""
SELECT file_name, record_no, nullif(complaint_id, '') AS feedback_id,
       CASE WHEN {parse_ts('date_received')} IS NOT NULL THEN
         CASE WHEN regexp_matches({_strip('date_received')}, '/')
              THEN try_strptime(regexp_extract({_strip('date_received')}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'), '%m/%d/%Y')
              ELSE try_strptime(regexp_extract({_strip('date_received')}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d') END
       END AS created_at,
       nullif(zip_code, '') AS user_id, nullif(submitted_via, '') AS channel,
       nullif(consumer_complaint_narrative, '') AS text,
       NOT (date_received IS NOT NULL AND date_received <> '' AND {parse_ts('date_received')} IS NULL) AS date_ok,
       ({" AND ".join(f"{c} IS NOT NULL" for c in _FIELDS)}) AS fields_ok
FROM complaint_records
"""

LATEST_SUCCESSFUL_LOAD = """
SELECT load_id, file_name, started_at AT TIME ZONE 'UTC' AS started_at FROM load_runs
WHERE status = 'success' ORDER BY started_at DESC, load_id DESC LIMIT 1
"""

RELOAD_DETECTION = """
WITH o AS (
  SELECT l.load_id, l.file_name,
         (SELECT count(*) FROM load_runs e WHERE e.file_name = l.file_name AND e.status = 'success'
            AND (e.started_at < l.started_at OR (e.started_at = l.started_at AND e.load_id < l.load_id))) AS earlier_loads,
         (SELECT e.load_id FROM load_runs e WHERE e.file_name = l.file_name AND e.status = 'success'
            AND (e.started_at < l.started_at OR (e.started_at = l.started_at AND e.load_id < l.load_id))
          ORDER BY e.started_at DESC, e.load_id DESC LIMIT 1) AS earlier_load_id
  FROM load_runs l
)
SELECT load_id, file_name, earlier_load_id, earlier_loads FROM o WHERE earlier_loads > 0
"""

LOAD_HISTORY_BY_FILE = """
SELECT f.file_name, f.landed_at AT TIME ZONE 'UTC' AS landed_at,
       count(l.load_id) AS attempts,
       count(*) FILTER (WHERE l.status = 'success') AS successes,
       count(*) FILTER (WHERE l.status = 'error') AS errors,
       count(*) FILTER (WHERE l.status = 'started') AS unfinished,
       arg_max(l.status, (l.started_at, l.load_id)) AS last_status,
       min(l.finished_at) FILTER (WHERE l.status = 'success') AT TIME ZONE 'UTC' AS first_success_at
FROM feed_files f LEFT JOIN load_runs l USING (file_name)
GROUP BY f.file_name, f.landed_at
"""

DUPLICATE_RECORD_REPORT = f"""
WITH r AS (SELECT c.*, f.landed_at FROM complaint_records c JOIN feed_files f USING (file_name)),
g AS (
  SELECT arg_min(struct_pack(file_name := file_name, record_no := record_no), (landed_at, file_name, record_no)) AS first,
         any_value(complaint_id) AS complaint_id, count(*) AS copies, count(DISTINCT file_name) AS files
  FROM r GROUP BY {", ".join(_FIELDS + ["rating"])}
)
SELECT first.file_name AS first_file, first.record_no AS first_record_no, complaint_id, copies, files
FROM g WHERE copies >= 2
"""

EDITED_NARRATIVE_VERSIONS = """
SELECT complaint_id, count(DISTINCT consumer_complaint_narrative) AS versions, count(*) AS records,
       max(length(consumer_complaint_narrative))::INTEGER AS longest_chars
FROM complaint_records
WHERE complaint_id IS NOT NULL AND complaint_id <> '' AND consumer_complaint_narrative IS NOT NULL
  AND trim(consumer_complaint_narrative, ' ') <> ''
GROUP BY complaint_id HAVING count(DISTINCT consumer_complaint_narrative) >= 2
"""

LATE_ARRIVAL_REPORT = f"""
WITH r AS (
  SELECT c.file_name, {parse_ts('c.date_received')} AS created_at, f.landed_at AT TIME ZONE 'UTC' AS landed_at
  FROM complaint_records c JOIN feed_files f USING (file_name)
)
SELECT file_name, count(*) AS records, count(created_at) AS dated,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(created_at) > 30 * 86400 * 1000000::BIGINT) AS late,
       max(floor((epoch_us(landed_at) - epoch_us(created_at)) / 86400000000.0))
         FILTER (WHERE created_at < landed_at)::INTEGER AS max_lag_days
FROM r GROUP BY file_name
"""

LATEST_RECORD_PER_COMPLAINT = """
WITH r AS (
  SELECT c.complaint_id, c.file_name, c.record_no, f.landed_at
  FROM complaint_records c JOIN feed_files f USING (file_name)
  WHERE c.complaint_id IS NOT NULL AND c.complaint_id <> ''
)
SELECT complaint_id,
       arg_max(file_name, (landed_at, file_name, record_no)) AS file_name,
       arg_max(record_no, (landed_at, file_name, record_no)) AS record_no,
       count(*) AS versions,
       arg_min(file_name, (landed_at, file_name, record_no)) AS first_file_name
FROM r GROUP BY complaint_id
"""

REFERENCE_SQL = {
    "header_mapping": HEADER_MAPPING,
    "timestamp_normalisation": TIMESTAMP_NORMALISATION,
    "lenient_rating_parse": LENIENT_RATING_PARSE,
    "record_coercion": RECORD_COERCION,
    "record_validation": RECORD_VALIDATION,
    "accept_reject_routing": ACCEPT_REJECT_ROUTING,
    "reject_reason_summary": REJECT_REASON_SUMMARY,
    "narrative_flag": NARRATIVE_FLAG,
    "narrative_split": NARRATIVE_SPLIT,
    "synthetic_summary": SYNTHETIC_SUMMARY,
    "attribute_fallback": ATTRIBUTE_FALLBACK,
    "textual_key": TEXTUAL_KEY,
    "nontextual_key": NONTEXTUAL_KEY,
    "bulk_projection": BULK_PROJECTION,
    "latest_successful_load": LATEST_SUCCESSFUL_LOAD,
    "reload_detection": RELOAD_DETECTION,
    "load_history_by_file": LOAD_HISTORY_BY_FILE,
    "duplicate_record_report": DUPLICATE_RECORD_REPORT,
    "edited_narrative_versions": EDITED_NARRATIVE_VERSIONS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "latest_record_per_complaint": LATEST_RECORD_PER_COMPLAINT,
}


def _written_day(x: str) -> str:
    s = _strip(x)
    return f"""CASE WHEN {parse_ts(x)} IS NOT NULL THEN
         CASE WHEN regexp_matches({s}, '/')
              THEN try_strptime(regexp_extract({s}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'), '%m/%d/%Y')
              ELSE try_strptime(regexp_extract({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d') END
       END"""


# Bronze rows of every successful load in the shape the silver step reads, with both keys.
_DETAIL = f"""
{_COERCED.strip()},
ok_loads AS (SELECT load_id, file_name, load_path, contract, started_at AT TIME ZONE 'UTC' AS started_at,
                    finished_at AT TIME ZONE 'UTC' AS finished_at FROM load_runs WHERE status = 'success'),
contract_rows AS (
  SELECT l.load_id, l.started_at, l.finished_at, v.record_no AS row_num, v.feedback_id, v.created_at, v.user_id,
         v.channel, v.rating, v.text,
         {_exact('v.header', 'Company')} AS company,
         coalesce({_exact('v.header', 'Product')}, {_exact('v.header', 'Sub-product')}) AS product,
         coalesce({_exact('v.header', 'Issue')}, {_exact('v.header', 'Sub-issue')}) AS issue,
         {_exact('v.header', 'Product')} AS product_raw,
         CASE WHEN NOT coalesce({_strip('v.text')} <> '', false) THEN
           nullif(concat_ws(', ', {", ".join(f"CASE WHEN {_exact('v.header', n)} <> '' THEN '{n}=' || {_exact('v.header', n)} END" for n in _SUMMARY_PARTS)}), '')
         END AS synthetic_summary
  FROM validated v JOIN ok_loads l ON l.file_name = v.file_name AND l.contract = v.contract AND l.load_path = 'contract'
  WHERE len(v.errors) = 0
),
bulk_all AS (
  SELECT l.load_id, l.started_at, l.finished_at, r.*,
         (len(list_filter({_VALUES}, lambda x: x IS NOT NULL)) <> 18
          OR (r.date_received IS NOT NULL AND r.date_received <> '' AND {parse_ts('r.date_received')} IS NULL)) AS breaks
  FROM complaint_records r JOIN ok_loads l ON l.file_name = r.file_name AND l.load_path = 'bulk'
),
bulk_rows AS (
  SELECT load_id, started_at, finished_at, record_no AS row_num, nullif(complaint_id, '') AS feedback_id,
         {_written_day('date_received')} AS created_at, nullif(zip_code, '') AS user_id,
         nullif(submitted_via, '') AS channel, NULL::DOUBLE AS rating, nullif(consumer_complaint_narrative, '') AS text,
         NULL::VARCHAR AS company, NULL::VARCHAR AS product, NULL::VARCHAR AS issue, NULL::VARCHAR AS product_raw,
         NULL::VARCHAR AS synthetic_summary
  FROM bulk_all WHERE load_id NOT IN (SELECT load_id FROM bulk_all WHERE breaks)
),
detail AS (SELECT * FROM contract_rows UNION ALL SELECT * FROM bulk_rows),
keyed AS (
  SELECT *, (text IS NOT NULL AND trim(text, ' ') <> '') AS is_textual,
         CASE WHEN text IS NOT NULL AND trim(text, ' ') <> '' THEN
           sha256(coalesce(text, '') || '|' || coalesce({_ts_text('created_at')}, '') || '|' || coalesce(user_id, '')
                  || '|' || coalesce(feedback_id, '') || '|' || coalesce(company, ''))
         ELSE
           sha256(coalesce({_ts_text('created_at')}, '') || '|' || coalesce(user_id, '') || '|' || coalesce(feedback_id, '')
                  || '|' || coalesce(company, '') || '|' || coalesce(product_raw, ''))
         END AS feedback_key
  FROM detail
),
merged AS (
  SELECT * FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM keyed b WHERE b.load_id = k.load_id AND b.is_textual = k.is_textual AND b.created_at IS NULL)
)"""

_ORD = "(started_at, load_id, row_num)"


def _first(c: str) -> str:
    return f"arg_min_null({c}, {_ORD}) AS {c}"


def _last_nonnull(c: str) -> str:
    return f"arg_max({c}, {_ORD}) FILTER (WHERE {c} IS NOT NULL) AS {c}"


_TEXTUAL_TABLE = f"""
textual AS (
  SELECT feedback_key, {_first('feedback_id')}, {_first('created_at')}, {_first('user_id')},
         {_last_nonnull('channel')}, {_last_nonnull('rating')}, {_last_nonnull('text')},
         {_first('company')}, {_first('product')}, {_first('issue')},
         arg_min(finished_at, {_ORD}) AS first_seen_at, arg_max(finished_at, {_ORD}) AS last_seen_at,
         arg_min(load_id, {_ORD}) AS load_id
  FROM merged WHERE is_textual GROUP BY feedback_key
)"""

_NONTEXTUAL_TABLE = f"""
nontextual AS (
  SELECT feedback_key, {_first('feedback_id')}, {_first('created_at')}, {_first('user_id')},
         {_last_nonnull('channel')}, {_first('company')}, {_first('product')}, {_first('issue')},
         {_last_nonnull('synthetic_summary')},
         arg_min(finished_at, {_ORD}) AS first_seen_at, arg_max(finished_at, {_ORD}) AS last_seen_at,
         arg_min(load_id, {_ORD}) AS load_id
  FROM merged WHERE NOT is_textual GROUP BY feedback_key
)"""

_SILVER = f"{_DETAIL.strip()},\n{_TEXTUAL_TABLE.strip()},\n{_NONTEXTUAL_TABLE.strip()}"

SILVER_TEXTUAL_REPLAY = f"""
WITH {_SILVER}
SELECT * FROM textual
"""

SILVER_NONTEXTUAL_REPLAY = f"""
WITH {_SILVER}
SELECT * FROM nontextual
"""

SILVER_UNIFIED_FEEDBACK = f"""
WITH {_SILVER}
SELECT feedback_key, feedback_id, created_at, user_id, channel, rating, text, first_seen_at, last_seen_at, load_id
FROM textual
"""

RAG_SOURCE_TEXTUAL = f"""
WITH {_SILVER}
SELECT feedback_key, feedback_id, created_at, company, product, issue, text AS body FROM textual
"""

GOLD_DAILY_COUNTS = f"""
WITH {_SILVER}
SELECT date_trunc('day', created_at)::TIMESTAMP AS day, count(*) AS feedback_count FROM textual GROUP BY 1 ORDER BY 1
"""

GOLD_RATING_DISTRIBUTION = f"""
WITH {_SILVER}
SELECT rating, count(*) AS n FROM textual GROUP BY 1 ORDER BY 1 NULLS LAST
"""

_BOTH = "both_tables AS (SELECT created_at, product, company, channel, first_seen_at FROM textual UNION ALL SELECT created_at, product, company, channel, first_seen_at FROM nontextual)"

GOLD_DAILY_PRODUCT_COUNTS = f"""
WITH {_SILVER}, {_BOTH}
SELECT date_trunc('day', created_at)::TIMESTAMP AS day, product, count(*) AS n FROM both_tables GROUP BY 1, 2
"""

GOLD_LATEST_PRODUCT_COUNTS = f"""
WITH {_SILVER}, {_BOTH},
d AS (SELECT date_trunc('day', created_at)::TIMESTAMP AS day, product, count(*) AS n FROM both_tables GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY day DESC, product ASC NULLS LAST))::INTEGER AS rank, day, product, n
FROM d ORDER BY day DESC, product ASC NULLS LAST LIMIT 10
"""

TOP_COMPANIES_PER_MONTH = f"""
WITH {_SILVER}, {_BOTH},
c AS (SELECT date_trunc('month', created_at)::DATE AS month, company, count(*) AS n
      FROM both_tables WHERE company IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, (row_number() OVER (PARTITION BY month ORDER BY n DESC, company))::INTEGER AS rank, company, n FROM c)
SELECT month, rank, company, n FROM r WHERE rank <= 5
"""

CHANNEL_MIX_BY_PRODUCT = f"""
WITH {_SILVER}, {_BOTH},
c AS (SELECT product, channel, count(*) AS n FROM both_tables GROUP BY 1, 2)
SELECT product, channel, n, n / sum(n) OVER (PARTITION BY product) AS share FROM c
"""

INGEST_LATENCY_BY_PRODUCT = f"""
WITH {_SILVER}, {_BOTH}
SELECT product, count(*) AS rows,
       avg((epoch_us(first_seen_at) - epoch_us(created_at)) / 1e6) / 86400 AS avg_latency_days,
       max((epoch_us(first_seen_at) - epoch_us(created_at)) / 1e6) / 86400 AS max_latency_days
FROM both_tables GROUP BY 1
"""

COMPLAINTS_IN_BOTH_TABLES = f"""
WITH {_SILVER},
t AS (SELECT feedback_id, count(*) AS textual_rows FROM textual WHERE feedback_id IS NOT NULL GROUP BY 1),
n AS (SELECT feedback_id, count(*) AS nontextual_rows FROM nontextual WHERE feedback_id IS NOT NULL GROUP BY 1)
SELECT feedback_id, textual_rows, nontextual_rows FROM t JOIN n USING (feedback_id)
"""

NARRATIVE_LENGTH_PROFILE = f"""
WITH {_SILVER}
SELECT product, count(*) AS narratives, min(length(text))::INTEGER AS min_chars, max(length(text))::INTEGER AS max_chars,
       avg(length(text)) AS avg_chars,
       sum(CASE WHEN length(text) = 0 THEN 0 ELSE greatest(ceil((length(text) - 800) / 680.0), 0) + 1 END)::BIGINT AS chunks
FROM textual GROUP BY 1
"""

CONSTRAINT_REPORT = f"""
WITH {_DETAIL.strip()},
per_key AS (SELECT load_id, feedback_key, count(*) AS c, count(*) FILTER (WHERE created_at IS NULL) AS nulls
            FROM keyed GROUP BY 1, 2),
per_load AS (SELECT load_id, sum(c) AS rows, sum(nulls) AS null_created_at, count(*) FILTER (WHERE c > 1) AS repeated_keys
             FROM per_key GROUP BY 1)
SELECT l.load_id, coalesce(p.rows, 0)::BIGINT AS rows, coalesce(p.null_created_at, 0)::BIGINT AS null_created_at,
       coalesce(p.repeated_keys, 0)::BIGINT AS repeated_keys, coalesce(p.null_created_at, 0) = 0 AS ok
FROM ok_loads l LEFT JOIN per_load p USING (load_id)
"""

SILVER_SNAPSHOT_AS_OF = SILVER_TEXTUAL_REPLAY.replace(
    "FROM load_runs WHERE status = 'success'",
    "FROM load_runs WHERE status = 'success' AND finished_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'",
)

REFERENCE_SQL.update(
    {
        "silver_textual_replay": SILVER_TEXTUAL_REPLAY,
        "silver_nontextual_replay": SILVER_NONTEXTUAL_REPLAY,
        "silver_unified_feedback": SILVER_UNIFIED_FEEDBACK,
        "rag_source_textual": RAG_SOURCE_TEXTUAL,
        "gold_daily_counts": GOLD_DAILY_COUNTS,
        "gold_rating_distribution": GOLD_RATING_DISTRIBUTION,
        "gold_daily_product_counts": GOLD_DAILY_PRODUCT_COUNTS,
        "gold_latest_product_counts": GOLD_LATEST_PRODUCT_COUNTS,
        "top_companies_per_month": TOP_COMPANIES_PER_MONTH,
        "channel_mix_by_product": CHANNEL_MIX_BY_PRODUCT,
        "ingest_latency_by_product": INGEST_LATENCY_BY_PRODUCT,
        "complaints_in_both_tables": COMPLAINTS_IN_BOTH_TABLES,
        "narrative_length_profile": NARRATIVE_LENGTH_PROFILE,
        "silver_snapshot_as_of": SILVER_SNAPSHOT_AS_OF,
    }
)
REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v is not None}

_LATEST = (
    "(SELECT load_id FROM load_runs WHERE status = 'success' ORDER BY started_at DESC, load_id DESC LIMIT 1)"
)

SILVER_SPLIT_LATEST_LOAD = SILVER_TEXTUAL_REPLAY.replace(
    "FROM load_runs WHERE status = 'success'",
    f"FROM load_runs WHERE status = 'success' AND load_id = {_LATEST}",
)

LATEST_LOAD_SLICE = f"""
WITH {_DETAIL.strip()}
SELECT load_id, row_num, feedback_id, created_at, user_id, channel, rating, text FROM detail
WHERE load_id = {_LATEST}
"""

STREAMING_FILE_INGEST = f"""
WITH {_COERCED.strip()}
SELECT file_name, record_no AS row_num, NULL::VARCHAR AS load_id, feedback_id, created_at, user_id, channel, rating, text
FROM validated WHERE contract = 'relaxed' AND len(errors) = 0
"""

STREAMING_DAILY_COUNTS = f"""
WITH {_COERCED.strip()}
SELECT date_trunc('day', created_at)::TIMESTAMP AS day, count(*) AS records,
       count(*) FILTER (WHERE text IS NOT NULL AND trim(text, ' ') <> '') AS textual
FROM validated WHERE contract = 'relaxed' AND len(errors) = 0 GROUP BY 1
"""

_CHUNKS = f"""
{_SILVER},
chunks AS (
  SELECT t.feedback_key AS doc_id, (s.i)::INTEGER AS chunk_id, t.feedback_id, t.created_at, t.company, t.product, t.issue,
         length(substring(t.text, s.i * 680 + 1, 800))::INTEGER AS chunk_chars,
         substring(t.text, s.i * 680 + 1, 800) AS chunk_text
  FROM textual t,
       LATERAL (SELECT unnest(range(0, CASE WHEN length(t.text) = 0 THEN 0
                                            ELSE greatest(ceil((length(t.text) - 800) / 680.0), 0)::BIGINT + 1 END)) AS i) s
)"""

NARRATIVE_CHUNKS = f"""
WITH {_CHUNKS.strip()}
SELECT * FROM chunks
"""

NEWEST_FIRST_POSITIONS = f"""
WITH {_CHUNKS.strip()}
SELECT doc_id, chunk_id, (row_number() OVER (ORDER BY created_at DESC, doc_id, chunk_id) - 1)::BIGINT AS position
FROM chunks
"""

LAYER_ROW_COUNTS = f"""
WITH {_CHUNKS.strip()},
rejected AS (
  SELECT v.record_no FROM validated v JOIN ok_loads l ON l.file_name = v.file_name AND l.contract = v.contract
  WHERE l.load_path = 'contract' AND len(v.errors) > 0
)
SELECT 'bronze' AS layer, (SELECT count(*) FROM detail) AS n
UNION ALL SELECT 'rejects', (SELECT count(*) FROM rejected)
UNION ALL SELECT 'silver_textual', (SELECT count(*) FROM textual)
UNION ALL SELECT 'silver_nontextual', (SELECT count(*) FROM nontextual)
UNION ALL SELECT 'retrieval_source', (SELECT count(*) FROM textual)
UNION ALL SELECT 'chunks', (SELECT count(*) FROM chunks)
"""

REFERENCE_SQL.update(
    {
        "latest_load_slice": LATEST_LOAD_SLICE,
        "narrative_chunks": NARRATIVE_CHUNKS,
        "newest_first_positions": NEWEST_FIRST_POSITIONS,
        "layer_row_counts": LAYER_ROW_COUNTS,
        "streaming_daily_counts": STREAMING_DAILY_COUNTS,
    }
)
# The streamed ingest assigns its own load ids, so they are compared without that column.
STREAMING_FILE_INGEST_NO_LOAD_ID = STREAMING_FILE_INGEST

_DELIVERIES = """
known AS (
  SELECT r.*, f.landed_at, row_number() OVER (PARTITION BY complaint_id ORDER BY f.landed_at DESC, r.file_name DESC, r.record_no DESC) AS newest
  FROM complaint_records r JOIN feed_files f USING (file_name) WHERE complaint_id <> ''
)"""

COMPLAINT_SURGE_ALERTS = f"""
WITH {_DELIVERIES.strip()},
dated AS (
  SELECT lower(trim(company, ' ')) AS company, date_trunc('week', {parse_ts('date_received')})::DATE AS week
  FROM known WHERE newest = 1
),
weekly AS (SELECT company, week, count(*) AS n FROM dated WHERE company <> '' AND week IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT a.company, a.week, a.n, coalesce(sum(b.n), 0)::BIGINT AS before
  FROM weekly a LEFT JOIN weekly b ON b.company = a.company AND b.week < a.week AND b.week >= a.week - 56
  GROUP BY ALL
)
SELECT * FROM judged WHERE n >= 5 AND 8 * n > 3 * before
"""

COMPANY_RESPONSE_SCORECARD = f"""
WITH {_DELIVERIES.strip()},
latest AS (
  SELECT lower(trim(company, ' ')) AS company, timely_response AS t, company_response_to_consumer AS r,
         {parse_ts('date_sent_to_company')}::DATE - {parse_ts('date_received')}::DATE AS days
  FROM known WHERE newest = 1
)
SELECT company, count(*) AS complaints,
       count(*) FILTER (WHERE t = 'Yes') / nullif(count(*) FILTER (WHERE t IN ('Yes', 'No')), 0) AS timely_share,
       count(*) FILTER (WHERE r IN ('Closed with monetary relief', 'Closed with non-monetary relief'))
         / nullif(count(*) FILTER (WHERE r <> ''), 0) AS relief_share,
       median(days)::DOUBLE AS median_days
FROM latest WHERE company <> '' GROUP BY company
"""

COMPLAINT_VERSION_HISTORY = f"""
WITH deliveries AS (
  SELECT r.*, f.landed_at, row_number() OVER (PARTITION BY complaint_id ORDER BY f.landed_at, r.file_name, r.record_no) AS i
  FROM complaint_records r JOIN feed_files f USING (file_name) WHERE complaint_id <> ''
),
compared AS (
  SELECT b.complaint_id, b.landed_at, b.i,
         list_filter([{', '.join(f"CASE WHEN a.i IS NOT NULL AND a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FIELDS)}], lambda x: x IS NOT NULL) AS changed
  FROM deliveries b LEFT JOIN deliveries a ON a.complaint_id = b.complaint_id AND a.i = b.i - 1
),
numbered AS (
  SELECT *, (1 + count(*) FILTER (WHERE len(changed) > 0) OVER (PARTITION BY complaint_id ORDER BY i))::INTEGER AS version FROM compared
),
versions AS (
  SELECT complaint_id, version, arg_min(landed_at, i) AS valid_from, count(*) AS deliveries, arg_min(changed, i) AS changed
  FROM numbered GROUP BY ALL
)
SELECT complaint_id, version, valid_from, lead(valid_from) OVER (PARTITION BY complaint_id ORDER BY version) AS valid_to, deliveries, changed
FROM versions
"""

DISTINCTIVE_TERMS_BY_PRODUCT = f"""
WITH {_SILVER.strip()},
words AS (SELECT DISTINCT feedback_key, product, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS term FROM textual),
sizes AS (SELECT product, count(*) AS of_product, sum(count(*)) OVER () AS of_all FROM textual GROUP BY product),
counted AS (SELECT product, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY term) AS everywhere FROM words GROUP BY product, term),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY (n * 1000000000000000::HUGEINT) // everywhere::HUGEINT DESC, n DESC, term) AS rank
  FROM counted WHERE n >= 10 AND product IS NOT NULL
)
SELECT product, rank::INTEGER AS rank, term, n AS narratives, n * of_all::DOUBLE / (everywhere * of_product::DOUBLE) AS lift
FROM ranked JOIN sizes USING (product) WHERE rank <= 20
"""

RECORD_LINEAGE = f"""
WITH {_DETAIL.strip()},
began AS (
  SELECT load_id, row_num, row_number() OVER (PARTITION BY is_textual, feedback_key ORDER BY started_at, load_id, row_num) AS nth FROM merged
)
SELECT l.load_id, r.record_no,
       CASE WHEN k.load_id IS NULL AND l.load_path = 'bulk' THEN 'aborted' WHEN k.load_id IS NULL THEN 'rejected'
            WHEN b.nth IS NULL THEN 'blocked' WHEN b.nth = 1 THEN 'inserted' ELSE 'updated' END AS outcome,
       CASE WHEN k.is_textual THEN 'textual' WHEN NOT k.is_textual THEN 'nontextual' END AS side, k.feedback_key
FROM ok_loads l JOIN complaint_records r USING (file_name)
LEFT JOIN keyed k ON k.load_id = l.load_id AND k.row_num = r.record_no
LEFT JOIN began b ON b.load_id = l.load_id AND b.row_num = r.record_no
"""

FEED_DRIFT_REPORT = f"""
WITH files AS (
  SELECT *, lag(file_name) OVER w AS previous_file, lag(header) OVER w AS previous_header
  FROM feed_files WINDOW w AS (PARTITION BY source_system ORDER BY landed_at, file_name)
),
places AS (SELECT unnest(range(1, 20)) AS place, unnest([{', '.join(f"'{c}'" for c in [*_FIELDS, 'rating'])}]) AS field),
filled AS (SELECT r.file_name, p.place, nullif(({_VALUES})[p.place], '') AS v FROM complaint_records r, places p),
shares AS (SELECT file_name, place, count(v) / count(*) AS share FROM filled GROUP BY ALL),
seen AS (SELECT DISTINCT file_name, place, v FROM filled WHERE v IS NOT NULL),
unseen AS (
  SELECT a.file_name, a.place, count(*) FILTER (WHERE s.v IS NULL) / count(*) AS share
  FROM filled a JOIN files f USING (file_name) LEFT JOIN seen s ON s.file_name = f.previous_file AND s.place = a.place AND s.v = a.v
  WHERE a.v IS NOT NULL GROUP BY ALL
)
SELECT f.file_name, f.previous_file, p.field, f.header[p.place] AS header, f.previous_header[p.place] AS previous_header,
       a.share AS filled_share, b.share AS previous_filled_share, u.share AS unseen_share
FROM files f CROSS JOIN places p
LEFT JOIN shares a ON a.file_name = f.file_name AND a.place = p.place
LEFT JOIN shares b ON b.file_name = f.previous_file AND b.place = p.place
LEFT JOIN unseen u ON u.file_name = f.file_name AND u.place = p.place
WHERE f.previous_file IS NOT NULL
"""

OPEN_COMPLAINT_BACKLOG = f"""
WITH span AS (SELECT date_trunc('month', min(landed_at AT TIME ZONE 'UTC')) AS a, date_trunc('month', max(landed_at AT TIME ZONE 'UTC')) AS b FROM feed_files),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month FROM span),
states AS (
  SELECT m.month, r.*, row_number() OVER (PARTITION BY m.month, complaint_id ORDER BY f.landed_at DESC, r.file_name DESC, record_no DESC) AS newest
  FROM months m JOIN feed_files f ON f.landed_at AT TIME ZONE 'UTC' < m.month + INTERVAL 1 MONTH
  JOIN complaint_records r ON r.file_name = f.file_name WHERE complaint_id <> ''
)
SELECT month, lower(trim(company, ' ')) AS company, count(*) AS open, min({parse_ts('date_received')})::DATE AS oldest
FROM states WHERE newest = 1 AND company_response_to_consumer = 'In progress' AND trim(company, ' ') <> '' GROUP BY ALL
"""

# Both silver tables over all successful loads but the first, compared with those over all.
_FIRST_LOAD = "(SELECT load_id FROM load_runs WHERE status = 'success' ORDER BY started_at, load_id LIMIT 1)"
_LATER_LOADS = ("FROM load_runs WHERE status = 'success'", f"FROM load_runs WHERE status = 'success' AND load_id <> {_FIRST_LOAD}")


def _withdrawn(side: str, table: str) -> str:
    return f"""
SELECT '{side}' AS side, o.feedback_key, CASE WHEN n.feedback_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.first_seen_at, n.last_seen_at, n.load_id
FROM ({table}) o LEFT JOIN ({table.replace(*_LATER_LOADS)}) n USING (feedback_key) WHERE o IS DISTINCT FROM n
"""


LOAD_WITHDRAWAL = _withdrawn("textual", SILVER_TEXTUAL_REPLAY) + "UNION ALL" + _withdrawn("nontextual", SILVER_NONTEXTUAL_REPLAY)

REFERENCE_SQL.update(
    {
        "record_lineage": RECORD_LINEAGE,
        "feed_drift_report": FEED_DRIFT_REPORT,
        "complaint_version_history": COMPLAINT_VERSION_HISTORY,
    }
)
