"""Links to dump files on mirror index pages.

Each page's HTML is parsed with the standard library's HTML parser inside an
Arrow-batched pandas UDF, one batch of pages per call, so parsing runs in
parallel across partitions; everything after parsing (filtering by substring,
numbering) is built-in Spark. The parser reads HTML as browsers do: tag and
attribute names ignore case, attribute values may be quoted either way or not at
all, character references are decoded, and comments and the contents of
``<script>`` and ``<style>`` are not markup.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code with the UDF, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _AnchorHrefs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href" and value is not None:
                self.hrefs.append(value)
                return

    handle_startendtag = handle_starttag


def anchor_hrefs(html: str | None) -> list[str]:
    """The href of every ``<a>`` element in document order, decoded."""
    if html is None:
        return []
    parser = _AnchorHrefs()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@pandas_udf(ArrayType(StringType()))
def anchor_hrefs_udf(html: pd.Series) -> pd.Series:
    return html.map(anchor_hrefs)


def extract_file_links(pages: DataFrame, needle: str = ".tsv.gz") -> DataFrame:
    """One row per anchor href containing ``needle`` (case-sensitive), numbered
    from 1 in page order: page_id, position, href."""
    hrefs = F.filter(anchor_hrefs_udf(F.col("html")), lambda h: h.contains(needle))
    return (
        pages.where(F.col("html").isNotNull())
        .select("page_id", F.posexplode(hrefs).alias("pos", "href"))
        .select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "href")
    )
