"""Cells of spreadsheet files."""

from __future__ import annotations

import io
import zipfile

import pytest

from edulake.sources.spreadsheets import column_letters, read_workbooks, workbook_cells
from edulake.sources.sheets import column_number

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHARED = "<si><t xml:space='preserve'> Rede &amp; &lt;b&gt; </t></si><si><r><t>Ensino </t></r><r><rPr/><t>Médio</t></r><rPh sb='0' eb='1'><t>no</t></rPh></si><si><t>a_x000D_b_x005F_x0041_</t></si><si/>"
FIRST = """<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c><c t="s"><v>2</v></c></row>
<row><c><v>4.1000000000000005</v></c><c r="C3" s="1"/><c t="n"><f>A1*2</f><v>8</v></c><c t="str"><f>A2</f><v>x</v></c></row>
<row r="9"><c r="A9" t="inlineStr"><is><t>linha 1&#10;linha 2</t></is></c><c t="s"><v>3</v></c><c t="str"><v></v></c></row>"""


def made_up_workbook(sheets: list[str]) -> bytes:
    """A small workbook whose second listed sheet is stored first."""
    relation = lambda n, kind, target: f'<Relationship Id="r{n}" Type="{OFFICE}/{kind}" Target="{target}"/>'
    listed = "".join(f'<sheet name="{n}" sheetId="{n + 5}" r:id="r{n}"/>' for n in range(len(sheets)))
    related = "".join(relation(n, "worksheet", f"/xl/s{len(sheets) - n}.xml") for n in range(len(sheets)))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("_rels/.rels", f"<Relationships>{relation(1, 'officeDocument', 'xl/workbook.xml')}</Relationships>")
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets>{listed}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{related}{relation(99, 'sharedStrings', 'texts.xml')}</Relationships>")
        book.writestr("xl/texts.xml", f"<sst {MAIN}>{SHARED}</sst>")
        for n, rows in enumerate(sheets):
            book.writestr(f"xl/s{len(sheets) - n}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


EXPECTED = [
    (0, 2, 2, "B2", "s", None, " Rede & <b> "),
    (0, 2, 27, "AA2", "s", None, "Ensino Médio"),
    (0, 2, 28, "AB2", "s", None, "a\rb_x0041_"),
    (0, 3, 1, "A3", None, None, "4.1000000000000005"),
    (0, 3, 3, "C3", None, None, None),
    (0, 3, 4, "D3", "n", "A1*2", "8"),
    (0, 3, 5, "E3", "str", "A2", "x"),
    (0, 9, 1, "A9", "inlineStr", None, "linha 1\nlinha 2"),
    (0, 9, 2, "B9", "s", None, ""),
    (0, 9, 3, "C9", "str", None, ""),
    (2, 1, 1, "A1", "n", None, "7"),
]
LAST = '<row><c t="n"><v>7</v></c></row>'


def test_cells_of_a_workbook():
    assert list(workbook_cells(made_up_workbook([FIRST, "", LAST]))) == EXPECTED


def test_files_are_found_in_folders(spark, tmp_path):
    for name in ("a.xlsx", "sub dir/é.xlsx"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(made_up_workbook([FIRST, "", LAST]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    found = sorted(map(tuple, read_workbooks(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted(((w, *cell) for w in ("a.xlsx", "sub dir/é.xlsx") for cell in EXPECTED), key=str)


def test_a_damaged_workbook_is_named(spark, tmp_path):
    (tmp_path / "bad.xlsx").write_bytes(b"PK damaged on purpose")
    with pytest.raises(Exception, match="bad.xlsx is not a readable workbook"):
        read_workbooks(spark, str(tmp_path)).collect()


def test_column_letters():
    assert all(column_number(column_letters(n)) == n for n in range(1, 20_000))
