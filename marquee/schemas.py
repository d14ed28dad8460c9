"""Names, types and vocabularies of the catalogue tables."""

from __future__ import annotations

# The missing-value placeholder of the dumps: the two characters backslash, N.
PLACEHOLDER = "\\N"

# The seven catalogue tables of a daily dump, by raw table name.
CATALOGUE_TABLES = (
    "title_basics",
    "title_ratings",
    "name_basics",
    "title_principals",
    "title_episode",
    "title_crew",
    "title_akas",
)

# File names a complete daily delivery folder holds.
EXPECTED_DUMP_FILES = (
    "title.basics.tsv.gz",
    "title.akas.tsv.gz",
    "title.crew.tsv.gz",
    "title.episode.tsv.gz",
    "title.principals.tsv.gz",
    "title.ratings.tsv.gz",
    "name.basics.tsv.gz",
)

DUMP_SUFFIX = ".tsv.gz"

# Columns that the clean layer types; every other column stays text.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "title_basics": {
        "isAdult": "int",
        "startYear": "int",
        "endYear": "int",
        "runtimeMinutes": "int",
    },
    "title_ratings": {"averageRating": "double", "numVotes": "bigint"},
    "title_episode": {"seasonNumber": "int", "episodeNumber": "int"},
    "name_basics": {"birthYear": "int", "deathYear": "int"},
    "title_principals": {"ordering": "int"},
    "title_akas": {"ordering": "int"},
}

# Columns that name a row of the tables that daily deltas change.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "name_basics": ("nconst",),
    "title_principals": ("tconst", "ordering"),
    "title_episode": ("tconst",),
    "title_crew": ("tconst",),
}

# Title types counted as television by the TV views.
TV_TYPES = ("tvShort", "tvMovie", "tvEpisode", "tvSeries", "tvMiniSeries", "tvSpecial")

# Every title type a valid title_basics row may carry.
TITLE_TYPES = (
    "movie",
    "short",
    "video",
    "videoGame",
    "tvEpisode",
    "tvSeries",
    "tvMiniSeries",
    "tvMovie",
    "tvSpecial",
    "tvShort",
    "tvPilot",
)

# Title types of a series that episodes may point to.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")

# Cells that pandas' CSV reader reads as missing by default; the opt-in
# not-available cleaning treats these, and the placeholder, as NULL.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
