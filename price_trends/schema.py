"""Column names and schemas of the raw lines, the trend store and the logs."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import types as T

# Columns of a raw transaction line, in file order, after header normalisation
# (see ``column_name``).  ``source_file`` is the path of the line's file,
# relative to the source folder.
RAW_COLUMNS = (
    "source_file",
    "no_disposition", "date_mutation", "nature_mutation", "valeur_fonciere",
    "no_voie", "btq", "type_de_voie", "voie", "code_postal", "commune",
    "code_departement", "code_commune", "section", "no_plan", "premier_lot",
    "surface_carrez_premier_lot", "nombre_de_lots", "code_type_local",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales",
    "nature_culture", "surface_terrain",
)

# The seven fields the loader needs.  A file lacking one of them is rejected
# before anything is written.
REQUIRED_FIELDS = (
    "date_mutation", "nature_mutation", "valeur_fonciere", "commune",
    "code_departement", "type_local", "surface_reelle_bati",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TREND_KEYS = ("code_dept", "commune", "annee")

# Schema of the trend store; declared, never inferred, so that ``01`` stays a
# string and an empty store is still readable.
TRENDS_SCHEMA = T.StructType([
    T.StructField("code_dept", T.StringType(), True),
    T.StructField("commune", T.StringType(), True),
    T.StructField("annee", T.IntegerType(), True),
    T.StructField("prix_median", T.DoubleType(), True),
    T.StructField("nb_ventes", T.LongType(), True),
])
TREND_COLUMNS = tuple(f.name for f in TRENDS_SCHEMA.fields)

SELECTIONS_SCHEMA = T.StructType([
    T.StructField("selection_id", T.LongType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("selected_at", T.TimestampType(), True),
    T.StructField("code_dept", T.StringType(), True),
    T.StructField("commune", T.StringType(), True),
])

# Header spellings of the published files whose normalised form differs from
# the column name used here (normalised header -> column name).
HEADER_ALIASES = {
    "b_t_q": "btq",
    "1er_lot": "premier_lot",
    "surface_carrez_du_1er_lot": "surface_carrez_premier_lot",
}


def column_name(header: str) -> str:
    """Column name of a file header: accents dropped, lower case, runs of other
    characters turned into ``_``.  ``"Valeur fonciere"`` -> ``valeur_fonciere``."""
    folded = unicodedata.normalize("NFKD", header)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    name = re.sub(r"[^0-9a-z]+", "_", folded.lower()).strip("_")
    return HEADER_ALIASES.get(name, name)
