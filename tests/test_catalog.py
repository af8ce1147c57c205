"""The file list read from made-up catalog pages."""

import pytest

from fleetlens.sources.catalog import extract_catalog, listed_files


def row(title, *ids):
    return f"<tr><td>{title}</td><td>" + "".join(f'<a href="https://files.example/file/d/{i}/view?x=1">get</a>' for i in ids) + "</td></tr>"


@pytest.mark.parametrize(("page", "expected"), [
    (row("Acidentes 2031 (Agrupados por pessoa)", "p31"), [(2031, "pessoas", "p31")]),
    (row("Acidentes <i>2031</i>\n (Agrupados por ocorr&ecirc;ncia)", "o31").upper().replace("ACIDENTES", "Acidentes")
     .replace("(AGRUPADOS POR OCORR&ECIRC;NCIA)", "(Agrupados por ocorr&ecirc;ncia)").replace("/FILE/D/", "/file/d/"), [(2031, "ocorrencias", "O31")]),
    (row("Acidentes 2031 (Agrupados por pessoa)", "first", "stray"), [(2031, "pessoas", "first")]),
    (row("Acidentes 2031 (Agrupados por pessoa)") + row("Manual (Agrupados por pessoa)", "m"), []),
    (row("Acidentes 2031 (Agrupados por pessoa - Todas as causas)", "all"), []),
    ("<h1>502 Bad Gateway</h1>", []), ("", []), (None, []),
])
def test_rows_of_a_page(page, expected):
    assert listed_files(page) == expected


def test_first_page_and_first_row_win(spark):
    title = "Acidentes 2031 (Agrupados por pessoa)"
    pages = spark.createDataFrame([(2, row(title, "older")), (1, row(title, "newest") + row(title, "again")), (3, None)],
                                  "page_order int, html string")
    assert [tuple(r) for r in extract_catalog(pages).collect()] == [(2031, "pessoas", "newest")]
