"""Queries for coin identity resolution and co-movement."""

from pyspark.sql import DataFrame, SparkSession

from crosswake.analytics import co_movement, identity
from crosswake.domain import PUMPING
from crosswake.queries import fragments as sql
from crosswake.sources.inputs import Inputs


def coin_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin code's name history with validity intervals (SCD Type 2)."""
    return identity.build_name_history(Inputs(spark, folder).raw_rows())


COIN_NAME_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, (korea_name, english_name) IS DISTINCT FROM lag((korea_name, english_name)) OVER seen
              AS renamed
    FROM {sql.RAW_ROWS} WHERE {sql.COIN_NOT_NULL} AND created_time IS NOT NULL
    WINDOW seen AS (PARTITION BY coin_code ORDER BY created_time, korea_name, english_name)
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER seen AS version FROM marked
    WINDOW seen AS (PARTITION BY coin_code ORDER BY created_time, korea_name, english_name)
)
SELECT coin_code, version, korea_name, english_name, min(created_time) AS valid_from,
       lead(min(created_time)) OVER (PARTITION BY coin_code ORDER BY version) AS valid_to,
       count(*) AS signal_count
FROM numbered GROUP BY coin_code, version, korea_name, english_name
"""


def coin_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group coin keys that are transitively linked by renames and code changes."""
    return identity.resolve_coin_identities(Inputs(spark, folder).raw_rows())


COIN_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE triples AS (
    SELECT {sql.COIN}, count(*) AS n FROM {sql.RAW_ROWS} WHERE {sql.COIN_NOT_NULL} GROUP BY ALL
), reach AS (
    SELECT coin_code AS origin, * FROM triples
    UNION
    SELECT origin, t.* FROM reach r JOIN triples t ON t.coin_code = r.coin_code
        OR (t.korea_name = r.korea_name AND t.english_name = r.english_name)
)
SELECT {sql.COIN}, group_code, count(*) OVER members AS group_size,
       (sum(n) OVER members)::BIGINT AS group_signals
FROM (SELECT {sql.COIN}, n, min(origin) AS group_code FROM reach GROUP BY ALL)
WINDOW members AS (PARTITION BY group_code)
"""


def co_pumping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of coins that regularly pump in the same screener run."""
    return co_movement.co_pumping_pairs(Inputs(spark, folder).signals(PUMPING))


CO_PUMPING_PAIRS_SQL = f"""
WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY coin_code) AS n
    FROM (SELECT DISTINCT coin_code, {sql.TIME_BUCKET} AS slot FROM raw_pumping WHERE slot IS NOT NULL)
)
SELECT a.coin_code AS coin_a, b.coin_code AS coin_b, a.n AS slots_a, b.n AS slots_b,
       count(*) AS shared_slots, count(*) / (a.n + b.n - count(*)) AS similarity
FROM slots a JOIN slots b ON a.slot = b.slot AND a.coin_code < b.coin_code
GROUP BY coin_a, coin_b, a.n, b.n
HAVING count(*) >= 3 AND 4 * count(*) >= a.n + b.n - count(*)
"""


def co_pump_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group coins into the connected components of the co-pumping graph."""
    return co_movement.co_pump_groups(Inputs(spark, folder).signals(PUMPING))


CO_PUMP_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS coin_code, unnest([coin_b, coin_a]) AS partner
    FROM ({CO_PUMPING_PAIRS_SQL})
), reach AS (
    SELECT coin_code, partner FROM links
    UNION
    SELECT r.coin_code, l.partner FROM reach r JOIN links l ON l.coin_code = r.partner
)
SELECT coin_code, min(partner) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.coin_code = reach.coin_code) AS partner_count
FROM reach GROUP BY coin_code
"""


def pump_leader_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank coins by how strongly their pumps lead other coins' pumps by one screener run."""
    return co_movement.rank_pump_leaders(Inputs(spark, folder).signals(PUMPING))
