"""The list of accident files on fetched copies of the open-data catalog page.

A page has a table with one row per file: a title such as "Acidentes 2024 (Agrupados por pessoa)"
and a link to the file. An HTML parser reads rows, titles and links, so tags and character
references inside a title make no difference.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The data set that each label in a title's parentheses names.
DATASETS = {"Agrupados por ocorrência": "ocorrencias", "Agrupados por pessoa": "pessoas"}


class FileTable(HTMLParser):
    """Collects [title, first link] of every table row."""

    def __init__(self, page: str):
        super().__init__()
        self.rows: list[list] = []
        self.inside = False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.inside = True
            self.rows.append(["", None])
        elif tag == "a" and self.inside and self.rows[-1][1] is None:
            self.rows[-1][1] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag == "tr":
            self.inside = False

    def handle_data(self, data):
        if self.inside:
            self.rows[-1][0] += data


def listed_files(page: str | None) -> list[tuple[int, str, str]]:
    """(ano, conjunto, arquivo_id) of the accident files on one page, in the page's order."""
    found = []
    for title, link in FileTable(page or "").rows:
        name, _, label = " ".join(title.split()).partition(" (")
        subject, _, year = name.rpartition(" ")
        steps = urlsplit(link or "").path.split("/")
        file_id = steps[steps.index("d") + 1:][:1] if "d" in steps else []
        dataset = DATASETS.get(label.partition(")")[0])
        if subject == "Acidentes" and year.isdecimal() and dataset and file_id and file_id[0]:
            found.append((int(year), dataset, file_id[0]))
    return found


def extract_catalog(pages: DataFrame, order: str | Column = "page_order") -> DataFrame:
    """(ano, conjunto, arquivo_id) for each year and data set on ``pages`` (html). Where several
    rows list the same, the page that comes first by ``order`` wins, and on it the first row."""
    def of(html: pd.Series) -> pd.Series:
        return html.map(listed_files, na_action=None)

    files = F.pandas_udf(of, "array<struct<ano:int,conjunto:string,arquivo_id:string>>")
    order = F.col(order) if isinstance(order, str) else order
    rows = pages.select(order.alias("page"), F.posexplode(files("html")).alias("row", "file")).select("page", "row", "file.*")
    return rows.groupBy("ano", "conjunto").agg(F.min_by("arquivo_id", F.struct("page", "row")).alias("arquivo_id"))
