"""Link stored trades to the official code master: legal codes, and current names of renamed districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aptfeed.functions.text import compose_address
from aptfeed.operators.joins import join_with_nulls
from aptfeed.operators.regions import build_region_dim, filter_active_codes
from aptfeed.schemas import ACTIVE_STATUS, TRADE_COLUMNS

PLACE = ["address_1", "address_2", "address_3"]


def _words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), " ", -1), lambda w: w != "")


def match_legal_codes(trades: DataFrame, master: DataFrame) -> DataFrame:
    """The legal codes of each neighbourhood that has trades, with the number of its trades.

    A neighbourhood matches a legal name of the same words, or one with another word right
    before the neighbourhood's own, as cities that have districts do. Every legal name is
    listed without each of its words in turn, with the number of words after the gap, so that
    an equality join finds both kinds. ``legal_code`` is null unless exactly one matches.
    """
    places = trades.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_trades"))
    own = F.size(_words("address_3"))
    whole = F.array_join(F.concat(*map(_words, PLACE)), " ")
    keys = F.explode(F.array(F.lit(-1), own))  # -1: no word is left out
    wanted = places.where(own > 0).select(*PLACE, whole.alias("name"), keys.alias("after"))

    words = filter_active_codes(master).select("legal_code", _words("legal_name").alias("w"))
    size = F.size("w")
    gaps = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.array_join(F.when(i == size, F.col("w")).otherwise(F.concat(F.slice("w", 1, i), F.slice("w", i + 2, size))), " ").alias("name"),
        F.when(i == size, -1).otherwise(size - i - 1).alias("after"),
    ))
    names = words.where(size > 0).select("legal_code", F.inline(gaps))
    found = wanted.join(names, ["name", "after"]).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_codes"), F.min("legal_code").alias("legal_code"))
    return join_with_nulls(places, found, PLACE, "left").select(
        *PLACE, "n_trades", F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes"), F.when(F.col("n_codes") == 1, F.col("legal_code")).alias("legal_code")
    )


_LIST = "list_filter(string_split({}, ' '), lambda w: w <> '')"
MATCH_LEGAL_CODES_SQL = f"""
WITH places AS (SELECT address_1, address_2, address_3, count(*) AS n_trades,
    {_LIST.format("address_1 || ' ' || address_2")} AS a, {_LIST.format("address_3")} AS b FROM apt_trades GROUP BY ALL),
codes AS (SELECT legal_code, {_LIST.format("legal_name")} AS l FROM legal_codes WHERE legal_status = '{ACTIVE_STATUS}'),
found AS (SELECT address_1, address_2, address_3, count(*) AS n_codes, min(legal_code) AS legal_code FROM places JOIN codes
  ON len(b) > 0 AND l[1:len(a)] = a AND l[len(l) - len(b) + 1:] = b AND len(l) - len(a) - len(b) IN (0, 1) GROUP BY ALL)
SELECT address_1, address_2, address_3, n_trades, coalesce(n_codes, 0) AS n_codes, CASE WHEN n_codes = 1 THEN legal_code END AS legal_code
FROM places LEFT JOIN found USING (address_1, address_2, address_3)"""


def _plain(district: str) -> Column:
    """A missing district, which is stored as null or one space, as empty text."""
    return F.when(F.col(district).isNull() | (F.col(district) == " "), "").otherwise(F.col(district))


def renamed_regions(regions: DataFrame, master: DataFrame) -> DataFrame:
    """Names of the region list that are no longer current, each with the one current name of its codes.

    Columns ``old_state, old_district, state, district``. A name whose codes have no current
    name, as for abolished districts, or several, isn't listed.
    """
    current = build_region_dim(master).select("code", "state", _plain("district").alias("district")).distinct()
    listed = regions.select(F.col("code").cast("int").alias("code"), F.col("state").alias("old_state"), _plain("district").alias("old_district")).distinct()
    known = current.select(F.col("state").alias("old_state"), F.col("district").alias("old_district")).distinct()
    outdated = listed.join(known, ["old_state", "old_district"], "left_anti")
    names = outdated.join(current, "code").groupBy("old_state", "old_district").agg(F.collect_set(F.struct("state", "district")).alias("names"))
    return names.where(F.size("names") == 1).select("old_state", "old_district", F.inline("names"))


def migrate_region_names(trades: DataFrame, regions: DataFrame, master: DataFrame) -> DataFrame:
    """The trade table with renamed districts under their current names; doing it again changes nothing.

    Only ``address_1``, ``address_2`` and ``address`` change, and only where a name has one successor.
    """
    successor = renamed_regions(regions, master).withColumnsRenamed({"state": "_state", "district": "_district"})
    place = (F.col("address_1") == F.col("old_state")) & (_plain("address_2") == F.col("old_district"))
    moved, new = F.col("_state").isNotNull(), {
        "address_1": F.col("_state"),
        "address_2": F.col("_district"),
        "address": compose_address("_state", "_district", "address_3", "address_4"),
    }
    joined = trades.join(successor, place, "left")
    return joined.select(*(F.when(moved, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in TRADE_COLUMNS))


_BLANK = "CASE WHEN {0} = ' ' THEN '' ELSE coalesce({0}, '') END"
MIGRATE_REGION_NAMES_SQL = f"""
WITH now AS (SELECT DISTINCT CAST(substr(CAST(legal_code AS VARCHAR), 1, 5) AS INT) AS code, split_part(legal_name, ' ', 1) AS s, split_part(legal_name, ' ', 2) AS d
  FROM legal_codes WHERE legal_status = '{ACTIVE_STATUS}'),
old AS (SELECT DISTINCT code, state AS s, {_BLANK.format("district")} AS d FROM region_codes),
successor AS (SELECT o.s, o.d, min(n.s) AS new_s, min(n.d) AS new_d FROM old o JOIN now n USING (code)
  WHERE (o.s, o.d) NOT IN (SELECT (s, d) FROM now) GROUP BY o.s, o.d HAVING count(DISTINCT (n.s, n.d)) = 1)
SELECT apt_name, coalesce(new_s, address_1) AS address_1, coalesce(new_d, address_2) AS address_2, address_3, address_4,
  CASE WHEN new_s IS NULL THEN address ELSE new_s || ' ' || new_d || ' ' || address_3 || ' ' || address_4 END AS address,
  age, floor, available_space, trade_date, trade_amount, insert_ymd
FROM apt_trades LEFT JOIN successor ON address_1 = s AND {_BLANK.format("address_2")} = d"""
