"""Sales as a whole, where the files spread one sale over several lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from price_trends.config import DEFAULT_RULES, Rules
from price_trends.functions import parse_date, parse_decimal_comma, pct_change
from price_trends.schema import RAW_COLUMNS, TREND_KEYS

STREET = ("no_voie", "btq", "type_de_voie", "voie")
HOUSE = ("code_departement", "code_commune", *STREET)
SALE = ("date_mutation", "valeur_fonciere", *HOUSE)
CORRECTION = "rectificatif"


def sales_by_disposition(sales: DataFrame) -> DataFrame:
    """Per trend key, the eligible lines and the distinct sales behind them.

    A sale is a date, value and street address; null address parts equal each
    other.  ``sales`` are eligible sales that carry the raw address columns.
    """
    keys = [F.col("code_departement").alias("code_dept"), "commune", "annee"]
    return (sales.groupBy(*keys, "date_mutation", "valeur_fonciere", *STREET).agg(F.count(F.lit(1)).alias("lines"))
            .groupBy(*TREND_KEYS).agg(F.sum("lines").cast("long").alias("nb_ventes"),
                                      F.count(F.lit(1)).cast("long").alias("nb_dispositions")))


def is_correction() -> Column:
    """Whether a line stands in a file that corrects others."""
    return F.coalesce(F.contains("source_file", F.lit(CORRECTION)), F.lit(False))


def apply_corrections(lines: DataFrame) -> DataFrame:
    """All lines but those that a correction file publishes anew.

    A line of an ordinary file goes if a line of a correction file equals it in
    everything but the file and the sale value; lines of correction files stay.
    """
    corrects = is_correction()
    same = [c for c in RAW_COLUMNS if c not in ("source_file", "valeur_fonciere")]
    corrections = lines.where(corrects)
    # Lines are sorted and compared by a number first, and in full only where it agrees.  Inside a struct nulls equal each other.
    digest, line = F.xxhash64(*same), F.struct(*same)
    anew = corrections.select(digest.alias("_digest"), line.alias("_line")).distinct()
    kept = lines.where(~corrects).join(anew, (digest == F.col("_digest")) & (line == F.col("_line")), "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(corrections.select(*RAW_COLUMNS))


def _line_digest() -> Column:
    """A number that stands for all fields of a line but its file, among the lines of one sale."""
    # The hash passes over nulls, so it also takes which fields are null.
    return F.xxhash64(*RAW_COLUMNS[1:], *[F.isnull(c) for c in RAW_COLUMNS[1:]])


def whole_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES, together: Sequence[str] = SALE) -> DataFrame:
    """One row per sale of houses and flats, with its price per m2 of all living area sold.

    Lines that differ only in their file count once.  A sale is what agrees in
    date, value and address.  Its price stands on every line, so it is divided by
    the area of all its houses and flats together; if one of them lacks its area,
    or area, value or price per m2 is out of bounds, the sale is left out.

    Sales that agree in ``together``, some of the columns that make a sale, are put
    together in one place, where later steps by these columns find them.
    """
    date, value = parse_date("date_mutation", rules.date_format), parse_decimal_comma("valeur_fonciere")
    house, flat = (F.coalesce(F.col("type_local") == kind, F.lit(False)) for kind in rules.property_types)
    typed = (lines.where((F.col("nature_mutation") == rules.nature) & date.isNotNull() & value.isNotNull())
             .select(date.alias("date_mutation"), value.alias("valeur_fonciere"), *HOUSE, house.alias("house"), flat.alias("flat"),
                     F.when(house | flat, parse_decimal_comma("surface_reelle_bati")).alias("surface"), _line_digest().alias("line")))
    # Repeats of a line belong to one sale, so lines travel once, to where their sale is put together.
    sales = (typed.repartition(*together).distinct().groupBy(*SALE)
             .agg(F.count(F.lit(1)).alias("n_lignes"), F.count_if("house").alias("n_maisons"),
                  F.count_if("flat").alias("n_appartements"), F.sum("surface").alias("surface_bati"),
                  F.count_if((F.col("house") | F.col("flat")) & F.col("surface").isNull()).alias("unmeasured")))
    price = F.try_divide("valeur_fonciere", "surface_bati")
    return (sales.where((F.col("n_maisons") + F.col("n_appartements") > 0) & (F.col("unmeasured") == 0))
            .withColumn("prix_m2", price).drop("unmeasured")
            .where((F.col("surface_bati") > rules.min_surface) & (F.col("valeur_fonciere") > rules.min_value)
                   & (F.col("prix_m2") > rules.price_low) & (F.col("prix_m2") < rules.price_high)))


def resold_houses(sales: DataFrame) -> DataFrame:
    """Successive prices of houses sold more than once, from :func:`whole_sales`.

    Only sales of exactly one house count, at a full address.  A day on which one
    house has several prices is left out.  One row per two consecutive sales.
    Sales put ``together`` by :data:`HOUSE` are not sent again.
    """
    located = [c for c in HOUSE if c not in ("btq", "type_de_voie")]
    single = sales.where((F.col("n_maisons") == 1) & (F.col("n_appartements") == 0)).dropna(subset=located)
    daily = (single.groupBy(*HOUSE, "date_mutation").agg(F.count(F.lit(1)).alias("prices"), F.max("valeur_fonciere").alias("price"))
             .where("prices = 1"))
    history = Window.partitionBy(*HOUSE).orderBy("date_mutation")
    return (daily.select(*HOUSE, F.lag("date_mutation").over(history).alias("date_achat"), F.lag("price").over(history).alias("prix_achat"),
                         F.col("date_mutation").alias("date_revente"), F.col("price").alias("prix_revente"))
            .where(F.col("date_achat").isNotNull()).withColumn("evolution", pct_change("prix_achat", "prix_revente")))
