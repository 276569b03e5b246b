"""DuckDB SQL that states what the feature store jobs return."""

from cartlens.plans.features_sql import customer_features_sql

VALUE_NUM = ("CASE WHEN regexp_matches(ltrim(feature_value), '^-?[0-9]') "
             "THEN TRY_CAST(trim(feature_value) AS DOUBLE) END")
VALUE_TEXT = "CASE WHEN ltrim(feature_value) LIKE '\"%' THEN json_extract_string(feature_value, '$') END"
VALUE_DEC = ("CASE WHEN regexp_matches(ltrim(feature_value), '^-?[0-9]') "
             "THEN TRY_CAST(trim(feature_value) AS DECIMAL(38,10)) END")


# Which copy stands for a load when copies disagree: one with a value, then the latest write.
COPY_PREFERENCE = "(feature_value IS NOT NULL) DESC, created_at DESC, feature_store_id DESC"

LOADS_SQL = f"""
SELECT customer_id, feature_group, feature_name, valid_from, feature_value
FROM store_loads
QUALIFY row_number() OVER (PARTITION BY customer_id, feature_group, feature_name, valid_from
                           ORDER BY {COPY_PREFERENCE}) = 1
"""


def current_rows_sql(cutoff: str | None) -> str:
    where = f"WHERE valid_from <= TIMESTAMP '{cutoff}'" if cutoff else ""
    return f"""
SELECT customer_id, feature_group, feature_name, feature_value, feature_data_type, valid_from
FROM store_loads {where}
QUALIFY row_number() OVER (PARTITION BY customer_id, feature_group, feature_name
                           ORDER BY valid_from DESC, {COPY_PREFERENCE}) = 1
"""


def valid_features_sql(cutoff: str | None) -> str:
    return f"""
SELECT customer_id, feature_group, feature_name, {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text,
  feature_data_type, valid_from
FROM ({current_rows_sql(cutoff)})
"""


def matrix_sql(cutoff: str) -> str:
    def num(name: str, typ: str, digits: int) -> str:
        return (f"CAST(max(CASE WHEN feature_name = '{name}' THEN round({VALUE_DEC}, {digits}) END) "
                f"AS {typ}) AS {name}")

    def txt(name: str) -> str:
        return f"max(CASE WHEN feature_name = '{name}' THEN {VALUE_TEXT} END) AS {name}"
    cols = [num("total_revenue", "DECIMAL(18,2)", 2), num("total_transactions", "INTEGER", 0),
            num("avg_order_value", "DECIMAL(18,2)", 2), num("days_since_last_purchase", "INTEGER", 0),
            num("recency_score", "INTEGER", 0), num("frequency_score", "INTEGER", 0),
            num("monetary_score", "INTEGER", 0), txt("preferred_category"), txt("preferred_device"),
            txt("customer_lifecycle_segment"), txt("churn_risk")]
    return f"SELECT customer_id, {', '.join(cols)} FROM ({current_rows_sql(cutoff)}) GROUP BY customer_id"


VALID_FEATURES_SQL = valid_features_sql("2025-01-01 00:00:00")
POINT_IN_TIME_FEATURES_SQL = valid_features_sql("2024-11-15 00:00:00")
FEATURE_MATRIX_SQL = matrix_sql("2025-01-01 00:00:00")
POINT_IN_TIME_MATRIX_SQL = matrix_sql("2024-11-15 00:00:00")

FEATURE_VERSIONS_SQL = f"""
WITH loads AS ({LOADS_SQL})
SELECT customer_id, feature_group, feature_name, valid_from,
  {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text,
  CAST(row_number() OVER w AS INTEGER) AS feature_version,
  lead(valid_from) OVER w IS NULL AS is_active,
  lead(valid_from) OVER w AS valid_to
FROM loads
WINDOW w AS (PARTITION BY customer_id, feature_group, feature_name ORDER BY valid_from)
"""

GET_CUSTOMER_FEATURES_SQL = f"""
SELECT feature_group, feature_name, value_num, value_text, feature_data_type, valid_from
FROM ({VALID_FEATURES_SQL}) WHERE customer_id = 'CUST_0000000001'
ORDER BY feature_group, feature_name
"""

GET_FEATURES_BY_GROUP_SQL = f"""
SELECT feature_name, value_num, value_text, valid_from
FROM ({VALID_FEATURES_SQL}) WHERE customer_id = 'CUST_0000000001' AND feature_group = 'rfm'
ORDER BY feature_name
"""

GET_SPECIFIC_FEATURES_SQL = f"""
SELECT feature_name, value_num, value_text
FROM ({VALID_FEATURES_SQL})
WHERE customer_id = 'CUST_0000000001' AND feature_name IN ('total_revenue', 'rfm_segment', 'churn_risk')
"""

GET_BATCH_FEATURES_SQL = f"""
SELECT customer_id, feature_name, value_num, value_text
FROM ({VALID_FEATURES_SQL})
WHERE customer_id IN (SELECT customer_id FROM feature_requests)
ORDER BY customer_id, feature_group, feature_name
"""

STORE_COVERAGE_SQL = f"""
SELECT feature_group, count(*) AS feature_count, count(DISTINCT customer_id) AS customer_count
FROM ({current_rows_sql(None)}) GROUP BY feature_group ORDER BY feature_group
"""

SAMPLE_ENTITY_FEATURES_SQL = f"""
WITH cur AS ({current_rows_sql(None)})
SELECT customer_id, feature_group, feature_name, {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text, valid_from
FROM cur WHERE customer_id = (SELECT min(customer_id) FROM cur)
ORDER BY feature_group, feature_name
"""

LOG_FEATURE_ACCESS_WITHOUT_ID_SQL = f"""
WITH cur AS ({current_rows_sql(None)}),
held AS (SELECT customer_id, feature_group, list_sort(list_distinct(list(feature_name))) AS names
         FROM cur GROUP BY customer_id, feature_group)
SELECT r.request_id, r.customer_id, r.feature_group,
  coalesce(h.names, CAST([] AS VARCHAR[])) AS feature_names,
  r.requested_at AS access_timestamp, r.access_purpose, r.model_id, r.user_id
FROM feature_requests r LEFT JOIN held h
  ON r.customer_id = h.customer_id AND r.feature_group = h.feature_group
"""

SERVE_FEATURE_REQUESTS_SQL = f"""
WITH loads AS ({LOADS_SQL}),
served AS (
  SELECT r.request_id, l.customer_id, l.feature_group, l.feature_name, l.feature_value, l.valid_from
  FROM feature_requests r JOIN loads l
    ON l.customer_id = r.customer_id
   AND (r.feature_group IS NULL OR l.feature_group = r.feature_group)
   AND (r.feature_names IS NULL OR list_contains(r.feature_names, l.feature_name))
   AND l.valid_from <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id, l.feature_group, l.feature_name
                             ORDER BY l.valid_from DESC) = 1)
SELECT request_id, customer_id, feature_group, feature_name,
  {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text, valid_from
FROM served
"""

FEATURE_QUALITY_SQL = f"""
WITH cur AS ({current_rows_sql(None)}),
d AS (SELECT *, {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text FROM cur),
s AS (
  SELECT feature_group, feature_name, count(*) AS total_records,
    count(*) FILTER (WHERE feature_value IS NULL) AS null_count,
    count(DISTINCT coalesce('n:' || CAST(value_num AS VARCHAR), 't:' || value_text)) AS unique_count,
    min(CASE WHEN feature_data_type = 'numeric' THEN value_num END) AS min_num,
    max(CASE WHEN feature_data_type = 'numeric' THEN value_num END) AS max_num,
    min(CASE WHEN feature_data_type = 'categorical' THEN value_text END) AS min_text,
    max(CASE WHEN feature_data_type = 'categorical' THEN value_text END) AS max_text,
    avg(CASE WHEN feature_data_type = 'numeric' THEN value_num END) AS mean_value,
    quantile_cont(CASE WHEN feature_data_type = 'numeric' THEN value_num END, 0.5) AS median_value,
    stddev_samp(CASE WHEN feature_data_type = 'numeric' THEN value_num END) AS std_dev
  FROM d GROUP BY feature_group, feature_name)
SELECT feature_group, feature_name, total_records, null_count,
  CAST(round(CAST(null_count AS DECIMAL(38,12)) * 100 / total_records, 2) AS DOUBLE) AS null_percentage,
  unique_count,
  CAST(round(CAST(unique_count AS DECIMAL(38,12)) * 100 / total_records, 2) AS DOUBLE) AS uniqueness_percentage,
  min_num, max_num, min_text, max_text, mean_value, median_value, std_dev,
  unique_count <= 1 OR round(CAST(null_count AS DECIMAL(38,12)) * 100 / total_records, 2) > 50 AS has_anomalies
FROM s
"""

CLUSTERED_STORE_WRITE_SQL = "SELECT * FROM store_loads"

STREAMING_STORE_CURRENT_SQL = f"""
WITH cur AS ({current_rows_sql(None)}),
n AS (SELECT customer_id, feature_group, feature_name, CAST(count(DISTINCT valid_from) AS INTEGER) AS v
      FROM store_loads GROUP BY ALL)
SELECT customer_id, feature_group, feature_name, {VALUE_NUM} AS value_num, {VALUE_TEXT} AS value_text,
  feature_data_type, n.v AS feature_version, valid_from
FROM cur JOIN n USING (customer_id, feature_group, feature_name)
"""


def load_rows_sql(cutoff: str) -> str:
    """The value, preference and recency features per buying customer at ``cutoff``, in long form."""
    return f"""
WITH cf AS ({customer_features_sql(cutoff)})
SELECT customer_id, 'aggregation' AS feature_group, 'total_revenue' AS feature_name,
  total_revenue AS value_num, NULL AS value_text, 'numeric' AS feature_data_type FROM cf
UNION ALL SELECT customer_id, 'aggregation', 'total_transactions', total_transactions, NULL, 'numeric' FROM cf
UNION ALL SELECT customer_id, 'aggregation', 'avg_order_value', avg_order_value, NULL, 'numeric' FROM cf
UNION ALL SELECT customer_id, 'behavioral', 'preferred_category', NULL, preferred_category, 'categorical' FROM cf
UNION ALL SELECT customer_id, 'behavioral', 'preferred_device', NULL, preferred_device, 'categorical' FROM cf
UNION ALL SELECT customer_id, 'temporal', 'days_since_last_purchase', days_since_last_purchase, NULL, 'numeric'
  FROM cf
"""


def _load_view_sql(rows_sql: str, cutoff: str, version: str) -> str:
    return f"""
SELECT l.customer_id, l.feature_group, l.feature_name, CAST(l.value_num AS DOUBLE) AS value_num,
  CAST(l.value_text AS VARCHAR) AS value_text, l.feature_data_type, CAST({version} AS INTEGER) AS feature_version,
  true AS is_active, TIMESTAMP '{cutoff}' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM ({rows_sql}) l
"""


LOAD_AGGREGATION_FEATURES_SQL = _load_view_sql(load_rows_sql("2025-01-01 00:00:00"), "2025-01-01 00:00:00", "1")

#: The published rows of all groups but rfm.
PUBLISHED_AGGREGATION_SQL = f"""
WITH earlier AS (
  SELECT customer_id, feature_group, feature_name, count(DISTINCT valid_from) AS k
  FROM store_loads WHERE valid_from < TIMESTAMP '2025-02-01 00:00:00' GROUP BY ALL),
rows AS ({load_rows_sql("2025-02-01 00:00:00")})
SELECT r.customer_id, r.feature_group, r.feature_name, CAST(r.value_num AS DOUBLE) AS value_num,
  CAST(r.value_text AS VARCHAR) AS value_text, r.feature_data_type,
  CAST(1 + coalesce(e.k, 0) AS INTEGER) AS feature_version, true AS is_active,
  TIMESTAMP '2025-02-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM rows r LEFT JOIN earlier e USING (customer_id, feature_group, feature_name)
"""
