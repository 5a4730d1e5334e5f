"""Reference SQL (DuckDB dialect) for the basket queries, used as test oracles.

The tables are registered as views under their own names (basket_lines,
profile_lines, answer_lines, pattern_lines, lineitem, orders, part).
Itemsets are found by brute force: every basket is reduced to its frequent
items and every subset of the reduced basket is enumerated with a recursive
CTE, so the oracle depends on neither mining algorithm.  Two-decimal
confidences use the integer form ``(200 f + g) // (2 g) / 100``, which rounds
half up exactly like the library.
"""

from __future__ import annotations

# Canonical item set of a text column: split on U+0020, drop empty and
# repeated tokens, sort by code point.
_SET = "list_sort(list_distinct(list_filter(string_split(coalesce({col}, ''), ' '), lambda x: x <> '')))"


def _set(col: str) -> str:
    return _SET.format(col=col)


_DISTINCT_BASKETS = """
b AS (
  SELECT basket_id, any_value(line) AS line, any_value(store_id) AS store_id,
         any_value(checkout_at) AS checkout_at, any_value(received_at) AS received_at
  FROM basket_lines GROUP BY basket_id)"""


def _mined(support: str, rounding: str, group: str = "0", where: str = "TRUE", at_least: int = 1) -> str:
    """CTEs nb (N per group), th (threshold), bi (basket items) and fi (itemsets)."""
    return (
        _DISTINCT_BASKETS
        + f""",
bg AS (SELECT basket_id, line, {group} AS g FROM b WHERE {where}),
nb AS (SELECT g, count(*) AS n FROM bg GROUP BY g),
bi AS (
  SELECT DISTINCT g, basket_id, t AS item
  FROM (SELECT g, basket_id, unnest(string_split(coalesce(line, ''), ' ')) AS t FROM bg)
  WHERE t <> ''),"""
        + _mined_tail(support, rounding, at_least)
    )


def _mined_tail(support: str, rounding: str, at_least: int = 1) -> str:
    return f"""
th AS (SELECT g, greatest({rounding}({support}::DOUBLE * n), {at_least})::BIGINT AS min_count FROM nb),""" + _MINE_REST


# Frequent single items, reduced baskets, every subset of a reduced basket,
# and the subsets that reach their group's threshold.
_MINE_REST = """
f1 AS (
  SELECT bi.g, bi.item FROM bi JOIN th ON th.g = bi.g
  GROUP BY bi.g, bi.item, th.min_count HAVING count(*) >= th.min_count),
rb AS (SELECT bi.g, bi.basket_id, bi.item FROM bi JOIN f1 ON f1.g = bi.g AND f1.item = bi.item),
subsets(g, id, items, tail) AS (
  SELECT g, basket_id, [item], item FROM rb
  UNION ALL
  SELECT s.g, s.id, list_append(s.items, r.item), r.item
  FROM subsets s JOIN rb r ON r.g = s.g AND r.basket_id = s.id AND r.item > s.tail),
fi AS (
  SELECT s.g, s.items, count(*)::BIGINT AS freq FROM subsets s JOIN th ON th.g = s.g
  GROUP BY s.g, s.items, th.min_count HAVING count(*) >= th.min_count)"""


_RULES = """,
expanded AS (SELECT g, items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1),
rules AS (
  SELECT e.g, a.items AS antecedent, e.consequent, e.freq::DOUBLE / a.freq AS confidence
  FROM expanded e JOIN fi a ON a.g = e.g AND a.items = list_filter(e.items, lambda x: x <> e.consequent)
  WHERE e.freq::DOUBLE / a.freq >= {conf}::DOUBLE)"""

_ROUNDED_RULES = """,
expanded AS (SELECT g, items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1),
rules AS (
  SELECT e.g, a.items AS antecedent, e.consequent,
         ((200 * e.freq + a.freq) // (2 * a.freq)) / 100 AS confidence
  FROM expanded e JOIN fi a ON a.g = e.g AND a.items = list_filter(e.items, lambda x: x <> e.consequent))"""


def _rules(conf: str = "0.6") -> str:
    return _RULES.format(conf=conf)


_PROFILES_FROM_LINES = f""",
p AS (SELECT profile_id, {_set('line')} AS items FROM profile_lines)"""

_MATCHING = """,
matches AS (
  SELECT p.profile_id, r.antecedent, r.consequent, r.confidence
  FROM p JOIN rules r
  ON list_has_all(p.items, r.antecedent) AND NOT list_contains(p.items, r.consequent)),
scores AS (
  SELECT profile_id, consequent AS item, max(confidence) AS score FROM matches GROUP BY 1, 2),
best AS (
  SELECT profile_id, item, score FROM scores
  QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, item) = 1)"""

_SHIPPED = _mined("0.2", "ceil")
_VARIANT = _mined("0.092", "floor")
_SHIPPED_MATCHING = _SHIPPED + _rules() + _PROFILES_FROM_LINES + _MATCHING
_VARIANT_MATCHING = _VARIANT + _ROUNDED_RULES + _PROFILES_FROM_LINES + _MATCHING


def _top1(fallback: str, key: str = "profile_id") -> str:
    return f"""
SELECT p.profile_id AS {key}, coalesce(best.item, '{fallback}') AS item, coalesce(best.score, 0.0)::DOUBLE AS score
FROM p LEFT JOIN best USING (profile_id)"""


def _top3(key: str = "profile_id") -> str:
    return f"""
SELECT profile_id AS {key}, rank, item, score FROM (
  SELECT profile_id, item, score,
         row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, item)::BIGINT AS rank
  FROM scores)
WHERE rank <= 3"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE" + "".join(parts)


# -- sources -----------------------------------------------------------------

PARSED_BASKETS_SQL = _with(
    _DISTINCT_BASKETS,
    f"\nSELECT basket_id, store_id, checkout_at, received_at, {_set('line')} AS items FROM b",
)

PARSED_PROFILES_SQL = f"SELECT profile_id, {_set('line')} AS items FROM profile_lines"

SAVED_PATTERN_SETS_SQL = f"""
SELECT DISTINCT items FROM (SELECT {_set('line')} AS items FROM pattern_lines) WHERE len(items) > 0"""

# -- mining ------------------------------------------------------------------

SUPPORT_THRESHOLDS_SQL = """
WITH nb AS (SELECT count(DISTINCT basket_id) AS n FROM basket_lines)
SELECT 'ceil' AS rounding, 0.2::DOUBLE AS min_support, n::BIGINT AS n_baskets,
       greatest(ceil(0.2::DOUBLE * n), 1)::BIGINT AS min_count FROM nb
UNION ALL
SELECT 'floor', 0.092::DOUBLE, n::BIGINT, greatest(floor(0.092::DOUBLE * n), 1)::BIGINT FROM nb"""

SHIPPED_ITEMSETS_SQL = _with(_SHIPPED, "\nSELECT items, freq FROM fi")

VARIANT_ITEMSETS_SQL = _with(_VARIANT, "\nSELECT items, freq FROM fi")

VARIANT_FREQUENT_ITEMS_SQL = _with(_VARIANT, "\nSELECT items[1] AS item, freq FROM fi WHERE len(items) = 1")

VARIANT_PREFIX_CANDIDATES_SQL = _with(
    _VARIANT,
    """,
pairs AS (SELECT items FROM fi WHERE len(items) = 2)
SELECT DISTINCT [a.items[1], a.items[2], b.items[2]] AS items
FROM pairs a JOIN pairs b ON a.items[1] = b.items[1] AND a.items[2] < b.items[2]""",
)

VARIANT_ALL_PAIR_CANDIDATES_SQL = _with(
    _VARIANT,
    """,
pairs AS (SELECT items FROM fi WHERE len(items) = 2)
SELECT DISTINCT list_sort(list_distinct(list_concat(a.items, b.items))) AS items
FROM pairs a JOIN pairs b ON a.items < b.items""",
)

ITEMSET_SIZE_COUNTS_SQL = _with(
    _DISTINCT_BASKETS,
    """,
bg AS (SELECT basket_id, line, 'fpgrowth' AS g FROM b UNION ALL SELECT basket_id, line, 'apriori' AS g FROM b),
nb AS (SELECT g, count(*) AS n FROM bg GROUP BY g),
bi AS (
  SELECT DISTINCT g, basket_id, t AS item
  FROM (SELECT g, basket_id, unnest(string_split(coalesce(line, ''), ' ')) AS t FROM bg)
  WHERE t <> ''),
th AS (
  SELECT g, CASE WHEN g = 'fpgrowth' THEN greatest(ceil(0.2::DOUBLE * n), 1)
                 ELSE greatest(floor(0.092::DOUBLE * n), 1) END::BIGINT AS min_count
  FROM nb),""",
    _MINE_REST,
    "\nSELECT g AS miner, len(items)::BIGINT AS size, count(*)::BIGINT AS n_itemsets FROM fi GROUP BY 1, 2",
)

SHIPPED_PATTERN_REPORT_SQL = _with(
    _SHIPPED,
    """
SELECT (row_number() OVER (ORDER BY freq, array_to_string(items, ' ')) - 1)::BIGINT AS position,
       array_to_string(items, ' ') AS pattern, freq
FROM fi""",
)

SHIPPED_PATTERN_LINES_SQL = _with(
    _SHIPPED,
    """
SELECT (row_number() OVER (ORDER BY freq, array_to_string(items, ' ')) - 1)::BIGINT AS line_no,
       array_to_string(items, ' ') AS line
FROM fi""",
)

# -- rules -------------------------------------------------------------------

EXPANDED_RULES_SQL = _with(
    _SHIPPED,
    """
SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq
FROM (SELECT items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1)""",
)

SHIPPED_RULES_SQL = _with(_SHIPPED, _rules(), "\nSELECT antecedent, consequent, confidence FROM rules")

VARIANT_RULES_SQL = _with(_VARIANT, _ROUNDED_RULES, "\nSELECT antecedent, consequent, confidence FROM rules")

RUN_SUMMARY_SQL = _with(
    _SHIPPED,
    _rules(),
    """
SELECT (SELECT n FROM nb)::BIGINT AS n_baskets, (SELECT count(*) FROM fi)::BIGINT AS n_patterns,
       (SELECT count(*) FROM rules)::BIGINT AS n_rules""",
)

# -- matching and recommendation ---------------------------------------------

SHIPPED_MATCHES_SQL = _with(_SHIPPED_MATCHING, "\nSELECT profile_id, antecedent, consequent, confidence FROM matches")

SHIPPED_SCORES_SQL = _with(_SHIPPED_MATCHING, "\nSELECT profile_id, item, score FROM scores")

SHIPPED_TOP1_SQL = _with(_SHIPPED_MATCHING, _top1("0"))

VARIANT_TOP1_SQL = _with(_VARIANT_MATCHING, _top1(""))

SHIPPED_TOP3_SQL = _with(_SHIPPED_MATCHING, _top3())

SHIPPED_RECOMMENDATION_LINES_SQL = _with(
    _SHIPPED_MATCHING,
    """
SELECT (row_number() OVER (ORDER BY p.profile_id) - 1)::BIGINT AS line_no, coalesce(best.item, '0') AS line
FROM p LEFT JOIN best USING (profile_id)""",
)

SHIPPED_RULE_MATCH_COUNTS_SQL = _with(
    _SHIPPED_MATCHING,
    """
SELECT r.antecedent, r.consequent, r.confidence, count(m.profile_id)::BIGINT AS n_profiles
FROM rules r LEFT JOIN matches m ON m.antecedent = r.antecedent AND m.consequent = r.consequent
GROUP BY r.antecedent, r.consequent, r.confidence""",
)

SHIPPED_PROFILE_MATCH_COUNTS_SQL = _with(
    _SHIPPED_MATCHING,
    """
SELECT p.profile_id, count(m.consequent)::BIGINT AS n_rules, count(DISTINCT m.consequent)::BIGINT AS n_items
FROM p LEFT JOIN matches m USING (profile_id) GROUP BY p.profile_id""",
)

SHIPPED_RECOMMENDED_ITEM_COUNTS_SQL = _with(
    _SHIPPED_MATCHING, "\nSELECT item, count(*)::BIGINT AS n_profiles FROM best GROUP BY item"
)

SHIPPED_TIED_TOP_SQL = _with(
    _SHIPPED_MATCHING,
    """,
top AS (SELECT profile_id, max(score) AS score FROM scores GROUP BY profile_id)
SELECT t.profile_id, t.score, count(*)::BIGINT AS n_tied
FROM top t JOIN scores s ON s.profile_id = t.profile_id AND s.score = t.score
GROUP BY t.profile_id, t.score HAVING count(*) >= 2""",
)

SHIPPED_FALLBACK_PROFILES_SQL = _with(
    _SHIPPED_MATCHING,
    """,
vocab AS (SELECT DISTINCT item FROM bi)
SELECT p.profile_id,
       CASE WHEN len(p.items) = 0 THEN 'empty'
            WHEN NOT EXISTS (SELECT 1 FROM vocab v WHERE list_contains(p.items, v.item)) THEN 'unknown_items'
            ELSE 'no_rule' END AS reason
FROM p WHERE p.profile_id NOT IN (SELECT profile_id FROM matches)""",
)

_ANSWERS = """,
ans AS (SELECT profile_id, any_value(item) AS item FROM answer_lines GROUP BY profile_id),
recs AS (SELECT p.profile_id, coalesce(best.item, '0') AS item FROM p LEFT JOIN best USING (profile_id))"""

SHIPPED_ACCURACY_SQL = _with(
    _SHIPPED_MATCHING,
    _ANSWERS,
    """
SELECT count(*)::BIGINT AS n_users,
       count(*) FILTER (WHERE r.item IS NOT NULL AND a.item IS NOT NULL AND r.item = trim(a.item, ' '))::BIGINT AS n_equal,
       CASE WHEN count(*) > 0 THEN
         (count(*) FILTER (WHERE r.item IS NOT NULL AND a.item IS NOT NULL AND r.item = trim(a.item, ' ')))::DOUBLE / count(*)
       END AS accuracy
FROM ans a LEFT JOIN recs r USING (profile_id)""",
)

# -- saved pattern file --------------------------------------------------------

_PATTERN_SETS = f"""
sets AS (SELECT DISTINCT items FROM (SELECT {_set('line')} AS items FROM pattern_lines) WHERE len(items) > 0),
bd AS (SELECT basket_id, any_value(line) AS line FROM basket_lines GROUP BY basket_id),
bs AS (SELECT basket_id, {_set('line')} AS items FROM bd)"""

SAVED_PATTERN_SUPPORT_SQL = (
    "WITH"
    + _PATTERN_SETS
    + """
SELECT s.items, count(bs.basket_id)::BIGINT AS freq
FROM sets s LEFT JOIN bs ON list_has_all(bs.items, s.items)
GROUP BY s.items"""
)

_PATTERN_RULES = (
    _PATTERN_SETS
    + """,
cnt AS (
  SELECT s.items, count(bs.basket_id)::BIGINT AS freq
  FROM (SELECT items FROM sets
        UNION SELECT list_filter(items, lambda x: x <> c) FROM (SELECT items, unnest(items) AS c FROM sets WHERE len(items) > 1)) s
  LEFT JOIN bs ON list_has_all(bs.items, s.items)
  GROUP BY s.items),
r AS (
  SELECT list_filter(items, lambda x: x <> c) AS antecedent, c AS consequent, items AS full_set
  FROM (SELECT items, unnest(items) AS c FROM sets WHERE len(items) > 1)),
scored AS (
  SELECT r.antecedent, r.consequent, f.freq AS itemset_freq, a.freq AS antecedent_freq,
         CASE WHEN a.freq > 0 THEN ((200 * f.freq + a.freq) // (2 * a.freq)) / 100 END AS confidence
  FROM r JOIN cnt f ON f.items = r.full_set JOIN cnt a ON a.items = r.antecedent)"""
)

SAVED_PATTERN_RULES_SQL = (
    "WITH" + _PATTERN_RULES + "\nSELECT antecedent, consequent, itemset_freq, antecedent_freq, confidence FROM scored"
)

SAVED_PATTERN_TOP1_SQL = _with(
    _PATTERN_RULES,
    """,
rules AS (SELECT antecedent, consequent, confidence FROM scored WHERE confidence IS NOT NULL)""",
    _PROFILES_FROM_LINES,
    _MATCHING,
    _top1(""),
)

# -- reports -------------------------------------------------------------------

_BASKET_SETS = _DISTINCT_BASKETS + f""",
bs AS (SELECT basket_id, store_id, checkout_at, received_at, {_set('line')} AS items FROM b),
bi AS (SELECT basket_id, unnest(items) AS item FROM bs)"""

ITEM_FREQUENCIES_SQL = _with(
    _BASKET_SETS,
    "\nSELECT item, count(*)::BIGINT AS freq, count(*)::DOUBLE / (SELECT count(*) FROM bs) AS support FROM bi GROUP BY item",
)

BASKET_ITEMS_SQL = _with(_BASKET_SETS, "\nSELECT basket_id, item FROM bi")

BASKET_SIZE_HISTOGRAM_SQL = _with(
    _BASKET_SETS, "\nSELECT len(items)::BIGINT AS n_items, count(*)::BIGINT AS n_baskets FROM bs GROUP BY 1"
)

LATE_ARRIVAL_SQL = _with(
    _BASKET_SETS,
    """
SELECT (checkout_at AT TIME ZONE 'UTC')::DATE AS checkout_date, count(*)::BIGINT AS n_baskets,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(checkout_at) > 86400000000)::BIGINT AS n_late
FROM bs WHERE checkout_at IS NOT NULL GROUP BY 1""",
)

STORE_BASKET_COUNTS_SQL = _with(
    _BASKET_SETS,
    """
SELECT store_id, count(*)::BIGINT AS n_baskets, count(*)::DOUBLE / (SELECT count(*) FROM bs) AS share
FROM bs GROUP BY store_id""",
)

REDELIVERED_BASKETS_SQL = """
SELECT basket_id, count(*)::BIGINT AS n_rows FROM basket_lines GROUP BY basket_id HAVING count(*) >= 2"""


def _line_faults(table: str) -> str:
    toks = "list_filter(string_split(line, ' '), lambda x: x <> '')"
    has = f"(line IS NOT NULL AND len({toks}) > 0)"
    faults = [
        ("null_line", "line IS NULL"),
        ("blank_line", f"line IS NOT NULL AND len({toks}) = 0"),
        ("leading_space", f"{has} AND starts_with(line, ' ')"),
        ("trailing_space", f"{has} AND suffix(line, ' ')"),
        ("double_space", f"{has} AND contains(line, '  ')"),
        ("tab", f"{has} AND contains(line, chr(9))"),
        ("nbsp", f"{has} AND contains(line, chr(160))"),
        ("repeated_item", f"{has} AND len(list_distinct({toks})) < len({toks})"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS source, '{name}' AS fault, count(*) FILTER (WHERE {cond})::BIGINT AS n_lines FROM {table}"
        for name, cond in faults
    )


LINE_QUALITY_SQL = _line_faults("basket_lines") + "\nUNION ALL\n" + _line_faults("profile_lines")

ANSWER_QUALITY_SQL = """
SELECT 'repeated_row' AS fault, (count(*) - count(DISTINCT profile_id))::BIGINT AS n FROM answer_lines
UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item IS NULL)::BIGINT FROM answer_lines
UNION ALL SELECT 'padded_item', count(*) FILTER (WHERE starts_with(item, ' ') OR suffix(item, ' '))::BIGINT FROM answer_lines
UNION ALL SELECT 'unknown_profile', count(DISTINCT profile_id)::BIGINT FROM answer_lines
  WHERE profile_id NOT IN (SELECT profile_id FROM profile_lines)"""

UNKNOWN_PROFILE_ITEMS_SQL = _with(
    _BASKET_SETS,
    _PROFILES_FROM_LINES,
    """
SELECT item, count(*)::BIGINT AS n_profiles FROM (SELECT unnest(items) AS item FROM p)
WHERE item NOT IN (SELECT item FROM bi) GROUP BY item""",
)

TOP_ITEM_PAIRS_SQL = _with(
    _BASKET_SETS,
    """
SELECT row_number() OVER (ORDER BY count(*) DESC, a.item, b.item)::BIGINT AS rank,
       a.item AS item_a, b.item AS item_b, count(*)::BIGINT AS freq
FROM bi a JOIN bi b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item
ORDER BY rank LIMIT 100""",
)

# -- per store and per month -----------------------------------------------------

_STORE = _mined("0.2", "ceil", group="store_id", at_least=20)
_MONTH = _mined(
    "0.2", "ceil", group="date_trunc('month', checkout_at AT TIME ZONE 'UTC')::DATE", where="checkout_at IS NOT NULL"
)

STORE_TOP_PAIRS_SQL = _with(
    _BASKET_SETS,
    """,
si AS (SELECT basket_id, store_id, unnest(items) AS item FROM bs)
SELECT a.store_id, row_number() OVER (PARTITION BY a.store_id ORDER BY count(*) DESC, a.item, b.item)::BIGINT AS rank,
       a.item AS item_a, b.item AS item_b, count(*)::BIGINT AS freq
FROM si a JOIN si b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.store_id, a.item, b.item
QUALIFY rank <= 100""",
)
STORE_ITEMSETS_SQL = _with(_STORE, "\nSELECT g AS store_id, items, freq FROM fi")
STORE_RULES_SQL = _with(_STORE, _rules(), "\nSELECT g AS store_id, antecedent, consequent, confidence FROM rules")
MONTH_ITEMSETS_SQL = _with(_MONTH, "\nSELECT g AS month, items, freq FROM fi")
MONTH_RULES_SQL = _with(_MONTH, _rules(), "\nSELECT g AS month, antecedent, consequent, confidence FROM rules")

STORE_TOP1_SQL = _with(
    _STORE,
    _rules(),
    f""",
p AS (
  SELECT l.profile_id, s.store_id, {_set('l.line')} AS items
  FROM profile_lines l LEFT JOIN profile_stores s ON s.profile_id = l.profile_id),
best AS (
  SELECT p.profile_id, r.consequent AS item, r.confidence AS score
  FROM p JOIN rules r ON r.g = p.store_id
    AND list_has_all(p.items, r.antecedent) AND NOT list_contains(p.items, r.consequent)
  QUALIFY row_number() OVER (PARTITION BY p.profile_id ORDER BY r.confidence DESC, r.consequent) = 1)
SELECT p.profile_id, p.store_id, coalesce(best.item, '0') AS item, coalesce(best.score, 0.0)::DOUBLE AS score
FROM p LEFT JOIN best ON best.profile_id = p.profile_id""",
)

MONTHLY_BACKTEST_SQL = _with(
    _MONTH,
    _rules(),
    f""",
ms AS (SELECT g, basket_id, {_set('line')} AS items FROM bg),
mi AS (SELECT g, basket_id, items, unnest(items) AS hidden FROM ms),
trials AS (SELECT g, basket_id, hidden, list_filter(items, lambda x: x <> hidden) AS rest FROM mi),
answers AS (
  SELECT t.g, t.basket_id, t.hidden, r.consequent
  FROM trials t JOIN rules r ON r.g + INTERVAL 1 MONTH = t.g
    AND list_has_all(t.rest, r.antecedent) AND NOT list_contains(t.rest, r.consequent)
  QUALIFY row_number() OVER (PARTITION BY t.g, t.basket_id, t.hidden ORDER BY r.confidence DESC, r.consequent) = 1)
SELECT later.g AS month, count(t.hidden)::BIGINT AS n_trials, count(a.consequent)::BIGINT AS n_answered,
       count(*) FILTER (WHERE a.consequent = t.hidden)::BIGINT AS n_hits,
       CASE WHEN count(t.hidden) > 0
         THEN (count(*) FILTER (WHERE a.consequent = t.hidden))::DOUBLE / count(t.hidden) END AS hit_rate
FROM nb later JOIN nb earlier ON earlier.g + INTERVAL 1 MONTH = later.g
LEFT JOIN trials t ON t.g = later.g
LEFT JOIN answers a ON a.g = t.g AND a.basket_id = t.basket_id AND a.hidden = t.hidden
GROUP BY later.g""",
)

# -- thresholds, similar items and later purchases -----------------------------------

THRESHOLD_COMPARISON_SQL = _with(
    _mined("0.1", "ceil"),
    _PROFILES_FROM_LINES,
    """,
expanded AS (SELECT items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1),
rules AS (
  SELECT a.items AS antecedent, e.consequent, e.freq, e.freq::DOUBLE / a.freq AS confidence
  FROM expanded e JOIN fi a ON a.items = list_filter(e.items, lambda x: x <> e.consequent)),
supports AS (
  SELECT s, greatest(ceil(s / 100 * (SELECT count(*) FROM b)), 1) AS min_count
  FROM (SELECT unnest([10, 15, 20, 25, 30]) AS s)),
settings AS (SELECT s, min_count, c FROM supports, (SELECT unnest([40, 60, 80]) AS c)),
matches AS (
  SELECT p.profile_id, r.consequent, r.freq, r.confidence
  FROM p JOIN rules r ON list_has_all(p.items, r.antecedent) AND NOT list_contains(p.items, r.consequent)),
best AS (
  SELECT s, c, profile_id, consequent AS item
  FROM matches JOIN settings ON freq >= min_count AND confidence >= c / 100
  QUALIFY row_number() OVER (PARTITION BY s, c, profile_id ORDER BY confidence DESC, consequent) = 1),
ans AS (SELECT profile_id, trim(any_value(item), ' ') AS item FROM answer_lines GROUP BY profile_id),
equal AS (
  SELECT settings.s, settings.c, count(*) AS n
  FROM settings CROSS JOIN ans JOIN p ON p.profile_id = ans.profile_id
  LEFT JOIN best ON best.s = settings.s AND best.c = settings.c AND best.profile_id = ans.profile_id
  WHERE ans.item = coalesce(best.item, '0') GROUP BY 1, 2)
SELECT t.s::BIGINT AS support_pct, t.c::BIGINT AS confidence_pct,
       (SELECT count(*) FROM fi WHERE freq >= t.min_count)::BIGINT AS n_itemsets,
       (SELECT count(*) FROM rules WHERE freq >= t.min_count AND confidence >= t.c / 100)::BIGINT AS n_rules,
       (SELECT count(*) FROM best WHERE best.s = t.s AND best.c = t.c)::BIGINT AS n_recommended,
       coalesce(equal.n, 0)::BIGINT AS n_equal,
       CASE WHEN (SELECT count(*) FROM ans) > 0
         THEN coalesce(equal.n, 0)::DOUBLE / (SELECT count(*) FROM ans) END AS accuracy
FROM settings t LEFT JOIN equal ON equal.s = t.s AND equal.c = t.c""",
)

_ALIKE = """,
si AS (SELECT basket_id, unnest(items) AS item FROM bs),
n AS (SELECT item, count(*) AS n FROM si GROUP BY item),
pairs AS (
  SELECT x.item AS held, y.item AS item, count(*) AS n_both
  FROM si x JOIN si y ON x.basket_id = y.basket_id AND x.item <> y.item GROUP BY 1, 2 HAVING count(*) >= 20),
alike AS (
  SELECT held, pairs.item, n_both::DOUBLE / (a.n + c.n - n_both) AS score
  FROM pairs JOIN n a ON a.item = held JOIN n c ON c.item = pairs.item)"""

SIMILAR_ITEM_TOP1_SQL = _with(
    _BASKET_SETS,
    _PROFILES_FROM_LINES,
    _ALIKE,
    """,
ph AS (SELECT profile_id, items, unnest(items) AS held FROM p),
best AS (
  SELECT ph.profile_id, s.item, s.held AS similar_to, s.score
  FROM ph JOIN alike s ON s.held = ph.held AND NOT list_contains(ph.items, s.item)
  QUALIFY row_number() OVER (PARTITION BY ph.profile_id ORDER BY s.score DESC, s.item, s.held) = 1)
SELECT p.profile_id, coalesce(best.item, '0') AS item, similar_to, coalesce(best.score, 0.0)::DOUBLE AS score
FROM p LEFT JOIN best ON best.profile_id = p.profile_id""",
)

RECOMMENDER_COMPARISON_SQL = _with(
    _SHIPPED,
    _rules(),
    _PROFILES_FROM_LINES,
    f""",
bs AS (SELECT basket_id, {_set('line')} AS items FROM b)""",
    _ALIKE,
    """,
hidden AS (SELECT items AS whole, unnest(items) AS hidden FROM p),
trials AS (SELECT row_number() OVER () AS t, list_filter(whole, lambda x: x <> hidden) AS items, hidden FROM hidden),
named AS (
  SELECT 'rules' AS method, t, consequent AS item, confidence AS score
  FROM trials JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
  UNION ALL
  SELECT 'similar', t, alike.item, score
  FROM (SELECT t, items, unnest(items) AS held FROM trials) x JOIN alike ON alike.held = x.held AND NOT list_contains(items, alike.item)
  UNION ALL
  SELECT 'popular', t, item, n::DOUBLE FROM trials JOIN (SELECT * FROM n ORDER BY n DESC, item LIMIT 500) ON NOT list_contains(items, item)),
best AS (SELECT method, t, item FROM named QUALIFY row_number() OVER (PARTITION BY method, t ORDER BY score DESC, item) = 1)
SELECT m.method, count(trials.t)::BIGINT AS n_trials, count(best.item)::BIGINT AS n_answered,
       count(*) FILTER (best.item = hidden)::BIGINT AS n_hits, count(DISTINCT best.item)::BIGINT AS n_items,
       count(*) FILTER (best.item = hidden)::DOUBLE / nullif(count(trials.t), 0) AS hit_rate
FROM (VALUES ('rules'), ('similar'), ('popular')) m(method) LEFT JOIN trials ON TRUE
LEFT JOIN best ON best.method = m.method AND best.t = trials.t GROUP BY m.method""",
)

NEXT_PURCHASE_RULES_SQL = _with(
    _BASKET_SETS,
    """,
cards AS (
  SELECT m.member_id, b.checkout_at, bs.items
  FROM bs JOIN b ON b.basket_id = bs.basket_id JOIN basket_members m ON m.basket_id = bs.basket_id
  WHERE m.member_id IS NOT NULL AND b.checkout_at IS NOT NULL),
bought AS (SELECT member_id, checkout_at, unnest(items) AS item FROM cards),
buyers AS (SELECT item, count(DISTINCT member_id) AS n FROM bought GROUP BY item),
later AS (
  SELECT x.item, y.item AS later_item, count(DISTINCT x.member_id)::BIGINT AS members
  FROM bought x JOIN bought y ON x.member_id = y.member_id AND x.checkout_at < y.checkout_at GROUP BY 1, 2)
SELECT later.item, later_item, members, members::DOUBLE / n AS confidence
FROM later JOIN buyers ON buyers.item = later.item
WHERE members >= ceil(0.2::DOUBLE * (SELECT count(DISTINCT member_id) FROM cards)) AND members::DOUBLE / n >= 0.6::DOUBLE""",
)

# -- order lines -------------------------------------------------------------------

_SALES = """
sales AS (
  SELECT l_orderkey, o_custkey, year(o_orderdate) AS yr, p_type, p_brand
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
  WHERE l_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),"""


def _order_mined(item: str, basket_key: str, support: str, rounding: str) -> str:
    return (
        _SALES
        + f"""
bi AS (SELECT DISTINCT 0 AS g, {basket_key} AS basket_id, {item} AS item FROM sales WHERE {item} IS NOT NULL),
nb AS (SELECT 0 AS g, count(DISTINCT basket_id) AS n FROM bi),"""
        + _mined_tail(support, rounding)
    )


def _order_profiles(item: str, key: str) -> str:
    return f""",
p AS (
  SELECT {key} AS profile_id, list_sort(list(DISTINCT {item})) AS items
  FROM sales WHERE yr = 2001 AND {item} IS NOT NULL GROUP BY 1)"""


_TYPES = _order_mined("p_type", "o_custkey * 10000 + yr", "0.2", "ceil")
_TYPES_VARIANT = _order_mined("p_type", "o_custkey * 10000 + yr", "0.092", "floor")
_BRANDS = _order_mined("p_brand", "l_orderkey", "0.003", "ceil")

PART_TYPE_ITEMSETS_SQL = _with(_TYPES, "\nSELECT items, freq FROM fi")
PART_TYPE_RULES_SQL = _with(_TYPES, _rules(), "\nSELECT antecedent, consequent, confidence FROM rules")
PART_TYPE_TOP1_SQL = _with(_TYPES, _rules(), _order_profiles("p_type", "l_orderkey"), _MATCHING, _top1("0", "order_key"))
PART_TYPE_TOP3_SQL = _with(_TYPES, _rules(), _order_profiles("p_type", "l_orderkey"), _MATCHING, _top3("order_key"))
PART_TYPE_VARIANT_TOP1_SQL = _with(
    _TYPES_VARIANT, _ROUNDED_RULES, _order_profiles("p_type", "l_orderkey"), _MATCHING, _top1("", "order_key")
)
BRAND_ITEMSETS_SQL = _with(_BRANDS, "\nSELECT items, freq FROM fi")
BRAND_TOP1_SQL = _with(
    _BRANDS, _rules("0.16"), _order_profiles("p_brand", "o_custkey"), _MATCHING, _top1("0", "customer_key")
)

# -- streams -------------------------------------------------------------------------

DAILY_ITEM_COUNTS_SQL = """
WITH ok AS (
  SELECT DISTINCT basket_id, line, (checkout_at AT TIME ZONE 'UTC')::DATE AS checkout_date
  FROM basket_lines
  WHERE checkout_at IS NOT NULL
    AND epoch_us(received_at) < epoch_us(date_trunc('day', checkout_at AT TIME ZONE 'UTC')) + 3 * 86400000000),
items AS (
  SELECT DISTINCT basket_id, checkout_date, t AS item
  FROM (SELECT basket_id, checkout_date, unnest(string_split(coalesce(line, ''), ' ')) AS t FROM ok)
  WHERE t <> '')
SELECT checkout_date, item, count(*)::BIGINT AS n_baskets FROM items GROUP BY 1, 2"""

STREAM_ITEM_COUNTS_SQL = _with(_BASKET_SETS, "\nSELECT item, count(*)::BIGINT AS freq FROM bi GROUP BY item")

TRENDING_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT basket_id, checkout_at, line FROM basket_lines WHERE checkout_at IS NOT NULL),
latest AS (SELECT max(epoch_us(checkout_at)) AS t FROM b),
items AS (SELECT DISTINCT basket_id, checkout_at, unnest(string_split(coalesce(line, ''), ' ')) AS item FROM b)
SELECT item, sum(pow(0.5, (t - epoch_us(checkout_at)) / 86400000000.0 / 7)) AS heat
FROM items, latest WHERE item <> '' GROUP BY item HAVING heat >= 1"""

# -- chance and revenue ----------------------------------------------------------------

# The tail of the hypergeometric distribution is summed term by term, and every tested
# pair is ranked, those never bought together included.
SIGNIFICANT_RULES_SQL = _with(
    _BASKET_SETS,
    """,
total AS (SELECT count(DISTINCT basket_id)::DOUBLE AS n FROM basket_lines),
f AS (SELECT item, count(*)::DOUBLE AS n FROM bi GROUP BY item HAVING count(*) >= 20),
kept AS (SELECT basket_id, item FROM bi SEMI JOIN f USING (item)),
met AS (SELECT x.item AS a, y.item AS b, count(*)::DOUBLE AS k FROM kept x JOIN kept y USING (basket_id) WHERE x.item <> y.item GROUP BY 1, 2),
pairs AS (
  SELECT x.item AS a, y.item AS b, x.n AS na, y.n AS nb, coalesce(k, 0) AS k, total.n AS n
  FROM f x JOIN f y ON x.item <> y.item CROSS JOIN total LEFT JOIN met ON met.a = x.item AND met.b = y.item),
tested AS (
  SELECT *, CASE WHEN k = 0 THEN 1 ELSE least(1, list_sum(list_transform(range(k::BIGINT, least(na, nb)::BIGINT + 1), lambda x:
    CASE WHEN n - na - nb + x < 0 THEN 0 ELSE exp(
      lgamma(na + 1) + lgamma(n - na + 1) + lgamma(nb + 1) + lgamma(n - nb + 1) - lgamma(n + 1)
      - lgamma(x + 1) - lgamma(na - x + 1) - lgamma(nb - x + 1) - lgamma(n - na - nb + x + 1)) END))) END AS p
  FROM pairs),
counts AS (SELECT round(ln(greatest(p, 1e-300)), 7) AS lp, max(p) AS p, count(*) AS c FROM tested GROUP BY 1),
ranked AS (SELECT lp, p * sum(c) OVER () / sum(c) OVER (ORDER BY lp) AS ratio FROM counts),
adjusted AS (SELECT lp, least(1, min(ratio) OVER (ORDER BY lp DESC)) AS adjusted_p FROM ranked)
SELECT a AS antecedent, b AS consequent, k / na AS confidence, p AS p_value, adjusted_p
FROM tested JOIN adjusted ON lp = round(ln(greatest(p, 1e-300)), 7)
WHERE adjusted_p <= 0.05 AND k / na >= 0.6""",
)

HIGH_REVENUE_BRAND_SETS_SQL = """
WITH RECURSIVE sold AS (
  SELECT l_orderkey AS id, p_brand AS item, sum(l_extendedprice * (1 - l_discount))::DOUBLE AS revenue
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_brand IS NOT NULL AND l_extendedprice * (1 - l_discount) >= 0 AND isfinite((l_extendedprice * (1 - l_discount))::DOUBLE)
  GROUP BY 1, 2),
sets(id, items, tail, revenue) AS (
  SELECT id, [item], item, revenue FROM sold
  UNION ALL
  SELECT s.id, list_append(s.items, n.item), n.item, s.revenue + n.revenue FROM sets s JOIN sold n ON n.id = s.id AND n.item > s.tail)
SELECT items, count(*)::BIGINT AS freq, sum(revenue) AS revenue FROM sets GROUP BY items
HAVING sum(revenue) >= 0.0025 * (SELECT sum(revenue) FROM sold)"""

# -- rules as of each day --------------------------------------------------------------

# Every subset of a basket's items that were frequent on any day, counted up to each day.
DAILY_RULES_SQL = _with(
    _BASKET_SETS,
    """,
d AS (SELECT basket_id, (received_at AT TIME ZONE 'UTC')::DATE AS day FROM b),
n AS (SELECT day, sum(count(*)) OVER (ORDER BY day) AS n FROM d GROUP BY day),
least_count AS (SELECT day, greatest(ceil(0.2::DOUBLE * n), 20) AS least FROM n),
grown AS (SELECT item, day, sum(count(*)) OVER (PARTITION BY item ORDER BY day) AS freq FROM bi JOIN d USING (basket_id) GROUP BY item, day),
ever AS (SELECT DISTINCT item FROM grown JOIN least_count USING (day) WHERE freq >= least),
rb AS (SELECT basket_id, day, item FROM bi JOIN d USING (basket_id) SEMI JOIN ever USING (item)),
subsets(id, day, items, tail) AS (
  SELECT basket_id, day, [item], item FROM rb
  UNION ALL
  SELECT s.id, s.day, list_append(s.items, r.item), r.item FROM subsets s JOIN rb r ON r.basket_id = s.id AND r.item > s.tail),
daily AS (SELECT items, day, count(*) AS n FROM subsets GROUP BY 1, 2),
fi AS (
  SELECT l.day, items, sum(n)::BIGINT AS freq FROM daily JOIN least_count l ON daily.day <= l.day
  GROUP BY l.day, items, least HAVING sum(n) >= least),
rules AS (SELECT day, items, freq, unnest(items) AS consequent FROM fi WHERE len(items) > 1)
SELECT r.day AS received_date, a.items AS antecedent, consequent, r.freq::DOUBLE / a.freq AS confidence
FROM rules r JOIN fi a ON a.day = r.day AND a.items = list_filter(r.items, lambda x: x <> consequent)
WHERE r.freq::DOUBLE / a.freq >= 0.6""",
)
