"""Reference SQL (DuckDB dialect) for the batch jobs, used to test them.

Each constant is a complete query over views named after the tables
(topic_records, domain_countries, agent_strings, browser). The statements
spell out the same rules as the Spark jobs in plain SQL: decode with type
checks, reject, keep the earliest delivery per id, enrich, then count.
"""

from vitrine.functions.agents import BROWSER_RULES, OS_RULES
from vitrine.functions.payload import MAX_EPOCH_SECONDS
from vitrine.functions.url import HOST_PATTERN
from vitrine.schema import EVENT_FIELDS, OPTION_KEYS


def _case(column: str, rules: tuple[tuple[str, str], ...]) -> str:
    whens = " ".join(
        f"WHEN regexp_matches({column}, '{pattern}') THEN '{name}'" for pattern, name in rules
    )
    return f"CASE {whens} ELSE 'Other' END"


def _field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    if name == "time_stamp":
        return (
            f"CASE WHEN is_object AND json_type(payload, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(payload, {path}) AS BIGINT) END AS {name}"
        )
    if name == "option":
        return (
            f"CASE WHEN is_object AND json_type(payload, {path}) = 'ARRAY' "
            f"THEN TRY(json_transform(json_extract(payload, {path}), '[\"MAP(VARCHAR, VARCHAR)\"]')) "
            f"END AS {name}"
        )
    return f"CASE WHEN is_object THEN json_extract_string(payload, {path}) END AS \"{name}\""


_FIELDS_SQL = ",\n    ".join(_field(f) for f in EVENT_FIELDS)
_FIELD_LIST = ", ".join(f'"{f}"' for f in EVENT_FIELDS)

BROWSER_CASE_SQL = _case("user_agent", BROWSER_RULES)
OS_CASE_SQL = _case("user_agent", OS_RULES)

# Decoding, validation, the earliest delivery per id, and enrichment.
EVENT_PIPELINE_SQL = f"""
WITH rec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
  FROM topic_records
), obj AS (
  SELECT *, CASE WHEN payload IS NULL OR payload = '' THEN false
                 WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
                 ELSE false END AS is_object
  FROM rec
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", is_object,
    {_FIELDS_SQL}
  FROM obj
), judged AS (
  SELECT *, CASE WHEN NOT is_object THEN 'unparseable'
                 WHEN id IS NULL OR id = '' THEN 'missing_id'
                 WHEN time_stamp IS NULL OR time_stamp < 0 OR time_stamp >= {MAX_EPOCH_SECONDS}
                   THEN 'bad_time_stamp'
            END AS reason
  FROM decoded
), valid AS (
  SELECT * FROM judged WHERE reason IS NULL
), kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS rn
    FROM valid) WHERE rn = 1
), lookup AS (
  SELECT lower(tld) AS ltld, max(country) AS lcountry FROM domain_countries GROUP BY 1
), hosted AS (
  SELECT *, CASE WHEN host IS NULL THEN NULL ELSE reverse(split_part(reverse(host), '.', 1)) END AS tld
  FROM (SELECT *, nullif(regexp_extract(lower(current_url), '{HOST_PATTERN}', 1), '') AS host FROM kept)
), enriched AS (
  SELECT hosted.*,
    to_timestamp(time_stamp) AS event_ts,
    DATE '1970-01-01' + CAST(floor((time_stamp + 25200) / 86400) AS INTEGER) AS event_date,
    CAST(floor(((time_stamp + 25200) % 86400) / 3600) AS INTEGER) AS event_hour,
    {BROWSER_CASE_SQL} AS browser,
    {OS_CASE_SQL} AS os,
    coalesce(lookup.lcountry, 'Unknown') AS country
  FROM hosted LEFT JOIN lookup ON lower(hosted.tld) = lookup.ltld
)"""

DECODE_EVENTS_SQL = EVENT_PIPELINE_SQL + f"""
SELECT "partition", "offset", {_FIELD_LIST} FROM decoded"""

PAYLOAD_TEXT_SQL = """
SELECT "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS payload
FROM topic_records"""

REJECTED_EVENTS_SQL = EVENT_PIPELINE_SQL + """
SELECT DISTINCT "partition", "offset", reason FROM judged WHERE reason IS NOT NULL"""

VALID_EVENTS_SQL = EVENT_PIPELINE_SQL + f"""
SELECT "partition", "offset", {_FIELD_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM valid)
WHERE rn = 1"""

DEDUPE_EVENTS_SQL = EVENT_PIPELINE_SQL + """
, positions AS (SELECT DISTINCT id, topic, "partition", "offset", "timestamp" FROM valid)
SELECT id,
  arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
  min("timestamp") AS arrival,
  count(*) AS deliveries
FROM positions GROUP BY id"""

REJECTED_BY_REASON_SQL = EVENT_PIPELINE_SQL + """
SELECT reason, count(*) AS records FROM (
  SELECT DISTINCT "partition", "offset", reason FROM judged WHERE reason IS NOT NULL)
GROUP BY reason"""

EVENT_TIME_SQL = EVENT_PIPELINE_SQL + """
SELECT id, event_ts, event_date, event_hour,
  CASE WHEN regexp_full_match(local_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN TRY_CAST(local_time AS TIMESTAMP) END AS local_ts
FROM enriched"""

EVENT_OPTIONS_SQL = EVENT_PIPELINE_SQL + f"""
SELECT id, CAST(pos - 1 AS INTEGER) AS pos, {", ".join(f"opt['{k}'] AS {k}" for k in OPTION_KEYS)}
FROM (SELECT id, unnest(option) AS opt, generate_subscripts(option, 1) AS pos FROM kept
      WHERE option IS NOT NULL AND len(option) > 0)"""

URL_HOST_PARTS_SQL = EVENT_PIPELINE_SQL + """
SELECT id, host, tld FROM enriched"""

COUNTRY_FROM_DOMAIN_SQL = EVENT_PIPELINE_SQL + """
SELECT id, country FROM enriched"""

BROWSER_FAMILY_SQL = f"""
SELECT user_agent, {BROWSER_CASE_SQL} AS browser FROM agent_strings"""

OS_FAMILY_SQL = f"""
SELECT user_agent, {OS_CASE_SQL} AS os FROM agent_strings"""

AGENT_FAMILY_PAIRS_SQL = f"""
SELECT user_agent, {BROWSER_CASE_SQL} AS browser, {OS_CASE_SQL} AS os, count(*) AS count
FROM agent_strings GROUP BY user_agent"""

ENRICH_EVENTS_SQL = EVENT_PIPELINE_SQL + """
SELECT id, event_ts, event_date, event_hour, collection, product_id, store_id, current_url,
       referrer_url, browser, os, country
FROM enriched"""

VIEW_FILTER_SQL = EVENT_PIPELINE_SQL + """
SELECT id, collection FROM enriched
WHERE collection IN ('view_product_detail', 'select_product_option')"""

EVENTS_ON_DAY_SQL = EVENT_PIPELINE_SQL + """
SELECT id, event_ts, event_hour FROM enriched WHERE event_date = DATE '2024-07-08'"""

EVENTS_IN_COUNTRY_SQL = EVENT_PIPELINE_SQL + """
SELECT id, store_id FROM enriched WHERE country = 'DE'"""

EVENTS_FOR_PRODUCT_SQL = EVENT_PIPELINE_SQL + """
SELECT id, event_date, event_hour FROM enriched WHERE product_id = '117342'"""

TOP_PRODUCTS_SQL = EVENT_PIPELINE_SQL + """
SELECT product_id, count(*) AS views FROM enriched
WHERE event_date = DATE '2024-07-08' AND product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id ORDER BY views DESC, product_id LIMIT 10"""

TOP_COUNTRIES_SQL = EVENT_PIPELINE_SQL + """
SELECT country, count(*) AS views FROM enriched
WHERE event_date = DATE '2024-07-08' AND country <> 'Unknown'
GROUP BY country ORDER BY views DESC, country LIMIT 10"""

TOP_REFERRERS_SQL = EVENT_PIPELINE_SQL + """
SELECT referrer_url, count(*) AS views FROM enriched
WHERE event_date = DATE '2024-07-08' AND referrer_url IS NOT NULL AND referrer_url <> ''
GROUP BY referrer_url ORDER BY views DESC, referrer_url LIMIT 5"""

STORE_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT store_id, count(*) AS views FROM enriched
WHERE country = 'DE' AND store_id IS NOT NULL AND store_id <> ''
GROUP BY store_id ORDER BY views DESC, store_id"""

PRODUCT_HOURLY_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT CAST(h.hour AS INTEGER) AS event_hour, count(e.id) AS views
FROM range(24) AS h(hour)
LEFT JOIN enriched e
  ON e.event_hour = h.hour AND e.product_id = '117342' AND e.event_date = DATE '2024-07-08'
GROUP BY h.hour ORDER BY h.hour"""

BROWSER_OS_HOURLY_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, browser, os, count(*) AS views FROM enriched GROUP BY ALL"""

BROWSER_HOURLY_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, browser, count(*) AS views FROM enriched GROUP BY ALL"""

OS_HOURLY_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, os, count(*) AS views FROM enriched GROUP BY ALL"""

HOURLY_PRODUCT_TABLE_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, product_id, count(*) AS views FROM enriched
WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY ALL"""

HOURLY_STORE_TABLE_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, country, store_id, count(*) AS views FROM enriched
WHERE store_id IS NOT NULL AND store_id <> '' GROUP BY ALL"""

HOURLY_REFERRER_TABLE_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, referrer_url, count(*) AS views FROM enriched
WHERE referrer_url IS NOT NULL AND referrer_url <> '' GROUP BY ALL"""


def _daily_top(key: str, condition: str, n: int, source: str = "enriched", prelude: str = "") -> str:
    return EVENT_PIPELINE_SQL + prelude + f"""
SELECT event_date, CAST(rank AS INTEGER) AS rank, {key}, views FROM (
  SELECT event_date, {key}, views,
         row_number() OVER (PARTITION BY event_date ORDER BY views DESC, {key}) AS rank
  FROM (SELECT event_date, {key}, count(*) AS views FROM {source} WHERE {condition} GROUP BY ALL))
WHERE rank <= {n}"""


DAILY_TOP_PRODUCTS_HISTORY_SQL = _daily_top(
    "product_id", "product_id IS NOT NULL AND product_id <> ''", 10
)
DAILY_TOP_COUNTRIES_HISTORY_SQL = _daily_top("country", "country <> 'Unknown'", 10)
DAILY_TOP_REFERRERS_HISTORY_SQL = _daily_top(
    "referrer_url", "referrer_url IS NOT NULL AND referrer_url <> ''", 5
)

DAILY_TOP_REFERRER_HOSTS_SQL = _daily_top(
    "referrer_host",
    "referrer_host IS NOT NULL",
    5,
    source="referrer_hosts",
    prelude=f"""
, referrer_hosts AS (
  SELECT event_date,
         nullif(regexp_extract(lower(referrer_url), '{HOST_PATTERN}', 1), '') AS referrer_host
  FROM enriched)""",
)

HOURLY_CLIENT_TABLE_SQL = BROWSER_OS_HOURLY_VIEWS_SQL

HOURLY_COUNTRY_TABLE_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, event_hour, country, count(*) AS views FROM enriched GROUP BY ALL"""

STORE_VIEWS_ALL_COUNTRIES_SQL = EVENT_PIPELINE_SQL + """
SELECT country, store_id,
       CAST(row_number() OVER (PARTITION BY country ORDER BY views DESC, store_id) AS INTEGER) AS rank,
       views
FROM (SELECT country, store_id, count(*) AS views FROM enriched
      WHERE country <> 'Unknown' AND store_id IS NOT NULL AND store_id <> '' GROUP BY ALL)"""

DAILY_COLLECTION_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, collection, count(*) AS views FROM enriched GROUP BY ALL"""

LATE_EVENT_AUDIT_SQL = EVENT_PIPELINE_SQL + """
, delays AS (
  SELECT event_date,
         CAST(floor((epoch_us("timestamp") - time_stamp * 1000000) / 1000000) AS BIGINT) AS delay
  FROM enriched)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE delay > 7200) AS late,
       max(delay) AS max_delay
FROM delays GROUP BY event_date"""

REDELIVERY_AUDIT_SQL = EVENT_PIPELINE_SQL + """
, positions AS (SELECT DISTINCT id, topic, "partition", "offset" FROM valid)
, per_id AS (SELECT id, count(*) AS deliveries FROM positions GROUP BY id)
SELECT e.event_date, count(*) AS ids, count(*) FILTER (WHERE p.deliveries > 1) AS redelivered,
       CAST(sum(p.deliveries - 1) AS BIGINT) AS extra
FROM enriched e JOIN per_id p USING (id) GROUP BY e.event_date"""

NEW_DIMENSION_MEMBERS_SQL = EVENT_PIPELINE_SQL + """
SELECT browser AS name FROM enriched
EXCEPT
SELECT name FROM browser"""

STAR_ROUNDTRIP_SQL = EVENT_PIPELINE_SQL + """
SELECT id, browser, os, country,
       CASE WHEN referrer_url IS NULL OR referrer_url = '' THEN 'Unknown' ELSE referrer_url END AS referrer
FROM enriched"""

BUILD_STAR_SQL = EVENT_PIPELINE_SQL + """
SELECT DISTINCT 'browser' AS dimension, browser AS name FROM enriched
UNION SELECT DISTINCT 'os', os FROM enriched
UNION SELECT DISTINCT 'country', country FROM enriched
UNION SELECT DISTINCT 'referrer',
  CASE WHEN referrer_url IS NULL OR referrer_url = '' THEN 'Unknown' ELSE referrer_url END FROM enriched"""

FACT_BY_DATE_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, count(*) AS facts FROM enriched GROUP BY event_date"""

WAREHOUSE_TOP_PRODUCTS_SQL = TOP_PRODUCTS_SQL
TOPIC_BACKFILL_SQL = ENRICH_EVENTS_SQL

MERGE_LANDED_EVENTS_SQL = EVENT_PIPELINE_SQL + f"""
, topic AS (SELECT {_FIELD_LIST}, "timestamp" AS loaded_at FROM kept)
, stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_FIELD_LIST}, loaded_at,
           row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
    FROM landed_events WHERE id NOT IN (SELECT id FROM topic)) WHERE rn = 1)
SELECT * FROM topic UNION ALL SELECT * FROM stored"""

SYNC_BROWSER_DIMENSION_SQL = f"""
SELECT name FROM browser
UNION ALL
(SELECT DISTINCT {BROWSER_CASE_SQL} AS name FROM agent_strings
 EXCEPT SELECT name FROM browser)"""

SYNC_OS_DIMENSION_SQL = f"""
SELECT name FROM os
UNION ALL
(SELECT DISTINCT {OS_CASE_SQL} AS name FROM agent_strings
 EXCEPT SELECT name FROM os)"""

CRAWLER_VIEWS_SQL = EVENT_PIPELINE_SQL + """
SELECT event_date, count(*) AS views,
       count(*) FILTER (WHERE regexp_matches(
         replace(lower(user_agent), 'cubot', '#'),
         'bot|crawl|spider|preview|externalhit|uptime|monitor')) AS crawler_views
FROM enriched GROUP BY event_date"""

TRENDING_PRODUCTS_SQL = EVENT_PIPELINE_SQL + """
, counts AS (
  SELECT product_id, count(*) FILTER (WHERE event_date = DATE '2024-07-08') AS views,
         count(*) FILTER (WHERE event_date < DATE '2024-07-08') AS earlier_views
  FROM enriched
  WHERE event_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-08' AND product_id <> ''
  GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY 7 * views - earlier_views DESC, product_id) AS INTEGER) AS rank,
       product_id, views, earlier_views
FROM counts WHERE 7 * views > earlier_views ORDER BY rank LIMIT 10"""

VISITOR_SESSIONS_SQL = EVENT_PIPELINE_SQL + """
, marked AS (
  SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp, id) <= 1800
                 THEN 0 ELSE 1 END AS starts
  FROM enriched WHERE device_id <> '')
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY time_stamp, id) AS visit FROM marked)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(DISTINCT nullif(product_id, '')) AS products,
       first(current_url ORDER BY time_stamp, id) AS entry_url,
       first(referrer_url ORDER BY time_stamp, id) AS entry_referrer,
       first(country ORDER BY time_stamp, id) AS country
FROM numbered GROUP BY device_id, visit"""

VISITOR_FUNNEL_SQL = EVENT_PIPELINE_SQL + """
, paths AS (
  SELECT device_id, country, first(event_date ORDER BY time_stamp, id) AS first_date,
         string_agg(CASE collection WHEN 'view_product_detail' THEN 'v' WHEN 'add_to_cart_action' THEN 'c'
                                    WHEN 'checkout' THEN 'p' ELSE '-' END, '' ORDER BY time_stamp, id) AS path
  FROM enriched WHERE device_id <> '' GROUP BY device_id, country)
SELECT first_date, country, count(*) AS visitors, count(*) FILTER (WHERE path LIKE '%v%') AS viewed,
       count(*) FILTER (WHERE path LIKE '%v%c%') AS carted,
       count(*) FILTER (WHERE path LIKE '%v%c%p%') AS checked_out
FROM paths GROUP BY first_date, country"""

CHECKOUT_SOURCES_SQL = EVENT_PIPELINE_SQL + f"""
, steps AS (
  SELECT id, device_id, time_stamp, collection, CASE WHEN referrer IS DISTINCT FROM host THEN referrer END AS source
  FROM (SELECT *, nullif(regexp_extract(lower(referrer_url), '{HOST_PATTERN}', 1), '') AS referrer FROM enriched))
, credited AS (
  SELECT c.id, coalesce(arg_max(a.source, (a.time_stamp, a.id)), 'Unknown') AS source
  FROM steps c LEFT JOIN steps a
    ON a.device_id = c.device_id AND a.device_id <> '' AND a.source IS NOT NULL
   AND (a.time_stamp < c.time_stamp OR (a.time_stamp = c.time_stamp AND a.id <= c.id))
  WHERE c.collection = 'checkout' GROUP BY c.id)
SELECT source, CAST(sum(arrival) AS BIGINT) AS arrivals, CAST(sum(checkout) AS BIGINT) AS checkouts
FROM (SELECT source, 1 AS arrival, 0 AS checkout FROM steps WHERE source IS NOT NULL
      UNION ALL SELECT source, 0, 1 FROM credited)
GROUP BY source"""

PRODUCT_OPTION_CHOICES_SQL = EVENT_PIPELINE_SQL + """
, chosen AS (
  SELECT DISTINCT id, product_id, opt['option_label'] AS option_label, opt['value_label'] AS value_label
  FROM (SELECT id, product_id, unnest(option) AS opt FROM kept
        WHERE collection IN ('select_product_option', 'select_product_option_quality')))
SELECT product_id, option_label, value_label, count(*) AS choices,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id, option_label) AS share
FROM chosen WHERE product_id <> '' AND option_label <> '' AND value_label <> ''
GROUP BY product_id, option_label, value_label"""

_CONTENT_SQL = ", ".join(
    "list_transform(option, lambda entry: list_sort(map_entries(entry)))" if f == "option" else f'"{f}"'
    for f in EVENT_FIELDS
)

LANDED_EVENTS_AUDIT_SQL = EVENT_PIPELINE_SQL + f"""
, topic AS (SELECT id, event_date, ROW({_CONTENT_SQL}) AS content FROM enriched)
, stored AS (SELECT id, ROW({_CONTENT_SQL}) AS content FROM landed_events)
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM stored)) AS missing,
       count(*) FILTER (WHERE id IN (SELECT id FROM stored)
                          AND (id, content) NOT IN (SELECT (id, content) FROM stored)) AS changed
FROM topic GROUP BY event_date"""

UNLABELLED_AGENT_PATTERNS_SQL = EVENT_PIPELINE_SQL + r"""
, agents AS (
  SELECT user_agent, trim(regexp_replace(
           regexp_replace(user_agent, '[^ \t\r\n/();,]*[0-9][^ \t\r\n/();,]*', '*', 'g'), '[ \t\r\n]+', ' ', 'g')) AS pattern
  FROM enriched WHERE browser = 'Other' AND regexp_matches(user_agent, '[^ \t\r\n]'))
SELECT pattern, count(*) AS views, count(DISTINCT user_agent) AS agents FROM agents GROUP BY pattern"""

RELATED_PRODUCTS_SQL = EVENT_PIPELINE_SQL + """
, interests AS (
  SELECT DISTINCT device_id, event_date, product_id FROM enriched
  WHERE device_id <> '' AND product_id <> '' AND NOT coalesce(regexp_matches(
    replace(lower(user_agent), 'cubot', '#'), 'bot|crawl|spider|preview|externalhit|uptime|monitor'), false))
, met AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS visits
  FROM interests a JOIN interests b USING (device_id, event_date)
  WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (
         PARTITION BY product_id ORDER BY visits DESC, related_product_id) AS INTEGER) AS rank,
       related_product_id, visits
FROM met QUALIFY rank <= 10"""

OFFSET_GAPS_SQL = EVENT_PIPELINE_SQL + """
, positions AS (
  SELECT DISTINCT "partition", "offset", id IN (SELECT id FROM landed_events) AS loaded FROM valid)
, placed AS (
  SELECT *, count(*) FILTER (WHERE loaded) OVER (PARTITION BY "partition" ORDER BY "offset") AS gap FROM positions)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records
FROM placed WHERE NOT loaded GROUP BY "partition", gap"""

TRAFFIC_ALARMS_SQL = EVENT_PIPELINE_SQL + """
, counted AS (SELECT * FROM enriched WHERE to_timestamp(time_stamp) <= "timestamp" + INTERVAL 5 MINUTE)
, days AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM counted)
, every_hour AS (
  SELECT country, event_date, CAST(h AS INTEGER) AS event_hour, count(id) AS views
  FROM (SELECT DISTINCT country FROM counted) CROSS JOIN days CROSS JOIN range(24) AS hours(h)
  LEFT JOIN (SELECT country, event_date, event_hour AS h, id FROM counted) USING (country, event_date, h)
  GROUP BY ALL)
, compared AS (
  SELECT a.country, a.event_date, a.event_hour, a.views, quantile_disc(b.views, 0.5) AS expected, list(b.views) AS earlier
  FROM every_hour a JOIN every_hour b ON a.country = b.country AND a.event_hour = b.event_hour
   AND b.event_date BETWEEN a.event_date - 7 AND a.event_date - 1 AND b.event_date IN (SELECT event_date FROM counted)
  GROUP BY ALL HAVING count(*) = 7)
, measured AS (
  SELECT * EXCLUDE (earlier), greatest(1.0, sqrt(expected), CAST(
    list_sort(list_transform(earlier, lambda one: abs(one - expected)))[4] AS DOUBLE)) AS spread
  FROM compared
  WHERE epoch(event_date) + 3600 * (event_hour + 1) - 25200 <= (SELECT max(time_stamp) FROM counted))
SELECT country, event_date, event_hour, views, expected, spread FROM measured WHERE abs(views - expected) > 3 * spread"""

RECOMMENDATION_RESULTS_SQL = EVENT_PIPELINE_SQL + r"""
, steps AS (
  SELECT id, device_id, product_id, time_stamp, collection = 'view_product_detail' AS is_view,
         coalesce(list_contains(string_split(regexp_extract(current_url, '^[^?]*\?([^#]*)', 1), '&'),
                                'itm_source=recommendation'), false) AS recommended
  FROM enriched WHERE product_id <> '' AND collection IN ('view_product_detail', 'add_to_cart_action'))
, credited AS (
  SELECT c.id, arg_max(v.recommended, (v.time_stamp, v.id)) AS credit
  FROM steps c JOIN steps v
    ON v.device_id = c.device_id AND v.device_id <> '' AND v.product_id = c.product_id AND v.is_view
   AND (v.time_stamp, v.id) < (c.time_stamp, c.id)
  WHERE NOT c.is_view GROUP BY c.id)
SELECT product_id, count(*) FILTER (WHERE is_view) AS views,
       count(*) FILTER (WHERE is_view AND recommended) AS recommended_views,
       count(*) FILTER (WHERE NOT is_view) AS carts, count(*) FILTER (WHERE credit) AS recommended_carts
FROM steps LEFT JOIN credited USING (id) GROUP BY product_id"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (
  SELECT DISTINCT device_id, CAST(make_timestamp((time_stamp + 25200) * 1000000) AS DATE) AS event_date
  FROM ({MERGE_LANDED_EVENTS_SQL})
  WHERE device_id <> '' AND time_stamp >= 0 AND time_stamp < 4102444800)
, firsts AS (SELECT device_id, min(event_date) AS first_date FROM days GROUP BY device_id)
, sizes AS (SELECT first_date, count(*) AS everyone FROM firsts GROUP BY first_date)
SELECT first_date, CAST(event_date - first_date AS INTEGER) AS days_after, count(*) AS visitors,
       count(*) / any_value(everyone) AS share
FROM days JOIN firsts USING (device_id) JOIN sizes USING (first_date) GROUP BY first_date, days_after"""

# All but the visitor, which depends on a secret key.
PUBLISHED_EVENTS_SQL = f"""
WITH pages AS (
  SELECT *, regexp_extract(current_url, '^[^?#]*') AS page, regexp_extract(referrer_url, '^[^?#]*') AS referrer
  FROM ({MERGE_LANDED_EVENTS_SQL}))
SELECT id, time_stamp, device_id <> '' IS TRUE AS has_visitor, store_id, collection, product_id,
       CASE WHEN contains(page, '://') THEN page[:strpos(page, '://') + 2]
         || regexp_replace(page[strpos(page, '://') + 3:], '^[^/]*@', '') ELSE page END AS page,
       CASE WHEN contains(referrer, '://') THEN referrer[:strpos(referrer, '://') + 2]
         || regexp_replace(referrer[strpos(referrer, '://') + 3:], '^[^/]*@', '') ELSE referrer END AS referrer
FROM pages"""

# Exact numbers; the summaries estimate them.
UNIQUE_VISITORS_SQL = EVENT_PIPELINE_SQL + """
, days AS (
  SELECT DISTINCT event_date, unnest([country, 'All']) AS country, device_id FROM enriched WHERE device_id <> '')
SELECT a.event_date, a.country, count(DISTINCT b.device_id) FILTER (WHERE b.event_date = a.event_date) AS day_visitors,
       count(DISTINCT b.device_id) AS week_visitors
FROM (SELECT DISTINCT event_date, country FROM days) a
JOIN days b ON a.country = b.country AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.event_date, a.country"""

# The ordered event types of every visit; the patterns are searched in these.
VISIT_STEPS_SQL = EVENT_PIPELINE_SQL + """
, marked AS (
  SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp, id) <= 1800
                 THEN 0 ELSE 1 END AS starts
  FROM enriched WHERE device_id <> '')
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY time_stamp, id) AS visit FROM marked)
SELECT list(collection ORDER BY time_stamp, id) AS steps
FROM numbered WHERE collection <> '' GROUP BY device_id, visit"""
