"""Shared DuckDB SQL fragments used to build each query's reference SQL.

They favor simplicity, traversing the hierarchy one level at a time, and share no logic with the Spark code.
"""

RESERVED = "('__root__', '__undefined__')"


def join_list_sql(ids: str, separator: str = "/") -> str:
    """Return SQL that joins a list into a string. An empty list yields an empty string and a null list yields null."""
    return f"CASE WHEN {ids} IS NOT NULL THEN coalesce(array_to_string({ids}, '{separator}'), '') END"


PATH_COLUMNS = f"{join_list_sql('parents')} AS path, len(parents) AS path_len"
PATH_CHANGE_COLUMNS = f"{join_list_sql('old_parents')} AS old_path, {PATH_COLUMNS}"
CHILD_SET_COLUMNS = (
    f"{join_list_sql('members', ',')} AS children, len(members) AS n_children"
)
REPORT_LINE_COLUMN = f"'ID ' || id || ' has parents List(' || {join_list_sql('parents', ', ')} || ')' AS line"
CHAIN_EXPR = "list_append(list_filter(parents, lambda a: a <> '__undefined__'), id)"


def history_ctes(edge_log: str) -> str:
    """Return the ``kept``, ``steps``, ``moves``, ``edges`` and ``named`` CTEs for an edge log."""
    return f"""
kept AS (
  SELECT DISTINCT * EXCLUDE (parent_id), parent_id AS stated_id,
         CASE WHEN parent_id = child_id THEN '__undefined__' ELSE coalesce(parent_id, '__root__') END AS new_parent_id
  FROM {edge_log} WHERE child_id NOT IN {RESERVED}),
steps AS (
  SELECT *, lag(new_parent_id, 1, '__undefined__') OVER by_child AS old_parent_id,
         row_number() OVER by_child AS row_no
  FROM kept WINDOW by_child AS (PARTITION BY child_id ORDER BY seq)),
moves AS (SELECT * FROM steps WHERE old_parent_id <> new_parent_id),
edges AS (
  SELECT child_id, new_parent_id AS parent_id, stated_id, seq AS last_seq,
         max(seq) FILTER (old_parent_id <> new_parent_id) OVER (PARTITION BY child_id) AS since_seq
  FROM steps QUALIFY seq = max(seq) OVER (PARTITION BY child_id)),
named AS (SELECT DISTINCT new_parent_id AS id FROM kept WHERE new_parent_id NOT IN {RESERVED})"""


# CTEs that derive ``cycles`` and ``lineage`` from ``edges`` and ``named``.
LINEAGE_CTES = """
heads AS (
  SELECT child_id AS id, []::VARCHAR[] AS parents FROM edges WHERE parent_id = '__root__'
  UNION ALL SELECT child_id, ['__undefined__'] FROM edges WHERE parent_id = '__undefined__'
  UNION ALL SELECT id, ['__undefined__'] FROM named ANTI JOIN edges ON id = child_id),
reaches(id, above) AS (
  SELECT child_id, parent_id FROM edges
  UNION SELECT id, parent_id FROM reaches JOIN edges ON above = child_id),
cycles AS (
  SELECT id, arg_max(above, since_seq) AS cut_id, count(*) AS cycle_len
  FROM reaches JOIN edges ON above = child_id GROUP BY id HAVING bool_or(id = above)),
uncut AS (SELECT * FROM edges ANTI JOIN cycles ON child_id = cut_id),
lineage(id, parents) AS (
  (SELECT * FROM heads UNION ALL SELECT DISTINCT cut_id, ['__undefined__'] FROM cycles)
  UNION ALL SELECT child_id, list_append(parents, id) FROM lineage JOIN uncut ON parent_id = id)"""

CLOSURE_CTES = f"""
chains AS (SELECT id, {CHAIN_EXPR} AS chain, parents[1] IS DISTINCT FROM '__undefined__' AS is_rooted FROM lineage),
closure AS (
  SELECT unnest(chain) AS ancestor_id, id, len(chain) - generate_subscripts(chain, 1) AS distance FROM chains)"""

WITH_HISTORY = f"WITH RECURSIVE {history_ctes('edge_log')}"
WITH_LINEAGE = f"{WITH_HISTORY}, {LINEAGE_CTES}, {CLOSURE_CTES}"


def resolution_subquery(edge_log: str, cte_name: str = "lineage") -> str:
    """Return a subquery that evaluates one of the CTEs above against the given edge log."""
    return f"(WITH RECURSIVE {history_ctes(edge_log)}, {LINEAGE_CTES}, {CLOSURE_CTES} SELECT * FROM {cte_name})"


def decode_utf8_sql(column: str) -> str:
    """Return SQL that decodes bytes as UTF-8, matching on their hex form to replace malformed sequences with U+FFFD."""
    cont_byte = "[89AB]."
    three_byte_prefix = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{cont_byte})"
    four_byte_prefix = f"(?:F0[9AB].|F48.|F[123]{cont_byte})"
    valid_pattern = f"[0-7].|(?:C[2-9A-F]|D.){cont_byte}|{three_byte_prefix}{cont_byte}|{four_byte_prefix}{cont_byte}{cont_byte}"
    sequences = f"regexp_extract_all(hex({column}), '{valid_pattern}|{three_byte_prefix}|{four_byte_prefix}(?:{cont_byte})?|..')"
    sanitized = f"list_transform({sequences}, lambda p: if(regexp_full_match(p, '{valid_pattern}'), p, 'EFBFBD'))"
    return f"coalesce(try(decode({column})), decode(unhex(array_to_string({sanitized}, ''))))"


DECODED_RECORDS = f"""(
  SELECT DISTINCT record_offset AS seq, {decode_utf8_sql("record_key")} AS child_id, {decode_utf8_sql("record_value")} AS parent_id
  FROM source_records)"""

LINE_TOKENS = r"""(
  SELECT line_no, line, string_split(regexp_replace(
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\t\n\x0B\f\r]', ' ', 'g'), ' ') AS tokens
  FROM edge_lines)"""

LINE_PAIRS = f"""(
  SELECT line_no, pair_no, row_number() OVER (ORDER BY line_no, pair_no) AS seq,
         tokens[2 * pair_no - 1] AS child_id, tokens[2 * pair_no] AS parent_id
  FROM (SELECT *, unnest(generate_series(1, len(tokens) // 2)) AS pair_no
        FROM {LINE_TOKENS} WHERE len(tokens) % 2 = 0))"""

LATEST_LINEAGE = "(SELECT id, max(seq) AS seq, arg_max(parents, seq) AS parents FROM lineage_log GROUP BY id)"

LATEST_CHILD_SETS = """(
  SELECT parent_id, list_sort(list_distinct(arg_max(children, seq))) AS members
  FROM child_set_log GROUP BY parent_id)"""


def child_sets_subquery(deltas: str) -> str:
    """Return a subquery that applies add and remove deltas to compute each parent's child set as ``members``."""
    return f"""(
  SELECT parent_id, coalesce(list(child_id ORDER BY child_id) FILTER (is_add), []) AS members
  FROM (SELECT parent_id, child_id, arg_max(is_add, seq) AS is_add FROM {deltas} GROUP BY ALL) GROUP BY parent_id)"""


MOVE_DELTAS = """(
  SELECT seq, false AS is_add, old_parent_id AS parent_id, child_id FROM moves
  UNION ALL SELECT seq, true, new_parent_id, child_id FROM moves)"""


def _is_string_array_sql(field_name: str) -> str:
    return f"""json_type(doc, '$.{field_name}') = 'ARRAY'
               AND len(list_filter(json_type(doc, '$.{field_name}[*]'), lambda t: t <> 'VARCHAR')) = 0"""


VALIDATED_RECORDS = f"""(
  SELECT *, CASE
      WHEN topic NOT IN ('child-parent-transition', 'parent-child-transition', 'children', 'destination')
        THEN 'unknown_topic'
      WHEN id IS NULL THEN 'null_key'
      WHEN record_value IS NULL THEN 'tombstone'
      WHEN topic = 'child-parent-transition' AND json_type(doc, '$.old_parent_id') = 'VARCHAR'
        AND json_type(doc, '$.new_parent_id') = 'VARCHAR' THEN 'ok'
      WHEN topic = 'parent-child-transition' AND json_type(doc, '$.child_id') = 'VARCHAR'
        AND json_type(doc, '$.is_add') = 'BOOLEAN' THEN 'ok'
      WHEN topic = 'children' AND {_is_string_array_sql("children")} THEN 'ok'
      WHEN topic = 'destination' AND {_is_string_array_sql("parents")} THEN 'ok'
      ELSE 'malformed' END AS status
  FROM (SELECT DISTINCT topic, record_offset, record_value, {decode_utf8_sql("record_key")} AS id,
               try_cast(try(decode(record_value)) AS JSON) AS doc FROM topic_records))"""
