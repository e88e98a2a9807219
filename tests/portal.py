"""Synthetic test data for a small publishing portal, including deliberately corrupted files."""

import io
import warnings
import zipfile
from datetime import datetime

BASE_URL = "https://portal.example"
ACCOUNTING_HEADER = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"
REGISTRY_HEADER = "REGISTRO_OPERADORA;CNPJ;Razao_Social;F;Modalidade;L;N;C;B;Cidade;UF"

LISTING_PAGES = {
    "contabil/": """
        <A HREF=2024/>a</A> <a title="x > href='no'" data-href=1999/ href = '2025/' href=x>b</a>
        <!-- <a href="2023/"> --> <script>document.write('<a href="2022/">')</script>
        <img alt='<a href="2021/">'> <area href="2020/"> <a name=top> <a href="2026/"> <a href>
        <a href="?a=1&amp;b=&#231;&#xE3;&eacute;&nosuch;"> <a\nhref="2025/"/> <a href="20255/">""",
    "contabil/2024/": """
        <a href="1T2024.zip"> <a href="4-Trimestre.zip"> <a href="7T2024.zip"> <a href="a.ZIP">
        <a href="2010_2_trimestre.ZIP"> <a href="x3t_final.zip"> <a href="x3t_final.ZIP">""",
    "contabil/2025/": """
        <a href="1T2025.zip"> <a href="1T2025.zip"> <a href="b&amp;c_1t2025.zip">
        <a href="4T2024.zip">
        <a href="cut_1T2025.zip"> <a href="flipped_1T2025.zip"> <a href="null_1T2025.zip">""",
    "contabil/2023/": '<a href="4T2029.zip">',
    "cadastro/": '<a href="A.CSV"> <a href="current.csv"> <a href="old.csv">',
    "mirror/cadastro/": '<a href="latin.csv">',
    "narrow/cadastro/": '<a href="narrow.csv">',
    "failed/cadastro/": None,
}


def build_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet contains the given row elements."""
    return build_zip(
        (
            "xl/workbook.xml",
            '<workbook xmlns="urn:m" xmlns:r="urn:r"><sheets><sheet r:id="b"/><sheet r:id="a"/>'
            "</sheets></workbook>",
        ),
        (
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="a" Type="x/worksheet" Target="worksheets/other.xml"/>'
            '<Relationship Id="b" Type="x/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
            '<Relationship Id="c" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>",
        ),
        ("xl/worksheets/other.xml", "<worksheet/>"),
        (
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="urn:m"><sheetData>{rows_xml}</sheetData></worksheet>',
        ),
        ("xl/sharedStrings.xml", f'<sst xmlns="urn:m">{shared_strings_xml}</sst>'),
    )


def build_archives() -> dict[str, bytes | None]:
    ragged_csv = (
        f"\n{ACCOUNTING_HEADER}\r\n000001;411;a;1,50\r\n\r\n000001;411;a;1,50\n"
        ' 000002 ;42;5" disk;R$ 2,005\n'
        '000001;41;"two\nlines; ""quoted""";-3,00\n000001;41;long;9,00;\n000003;41\n ;41;a;9,00\n'
        '""\n000001; 41;a;9,00\n000001;31;a;9,00\n000004;41;a;1.234,56'
    )
    large_csv = ACCOUNTING_HEADER + "".join(
        f"\n{i % 7:06d};411;a;{i},00" for i in range(2_500)
    )
    workbook = build_workbook(
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="D1" t="s"><v>1</v></c>'
        '<c r="E1" t="inlineStr"><is><t>Valor</t></is></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>2</v></c><c r="E2"><v>1.5E2</v></c>'
        '<c r="H2"><v>1</v></c></row><row r="3"/>'
        '<row r="9"><c r="B9"><v>191</v></c><c r="D9" t="str"><v> Ágil </v></c><c r="E9"/></row>',
        "<si><t>CNPJ</t></si><si><r><t>Opera</t></r><r><t>dora</t></r></si><si><t>000001</t></si>",
    )
    uncompressed_zip = build_zip(
        ("a.csv", f"{ACCOUNTING_HEADER}\n000001;41;a;10,00"),
        ("b.pdf", "MARK"),
        method=zipfile.ZIP_STORED,
    )
    return {
        "contabil/2025/1T2025.zip": build_zip(
            ("deep/er/ragged.CSV", ragged_csv.encode("utf-8-sig")),
            (
                "relação.txt",
                "Num_Cnpj|Operadora|valor|VALOR\n0.01-91| Ação |1|2\nISENTO||3|4".encode(
                    "latin-1"
                ),
            ),
            ("mixed.csv", 'note;x,cnpj,razaosocial,despesa\n;"a,191,"B;C",5\n'),
            (
                "tabs.txt",
                "reg_ans\tdescricao\tvl_saldo_inicial\n000001\tno account\t9\n",
            ),
            ("padded.csv", "cnpj; operadora;valor\n1;a;9"),
            ("twice.csv", f"{ACCOUNTING_HEADER}\n000001;41;a;9,00"),
            ("twice.csv", f"{ACCOUNTING_HEADER}\n000001;41;a;7,00"),
            ("empty.csv", ""),
            ("one_column.txt", "just words"),
            ("folder.csv/", ""),
            ("inner.zip", uncompressed_zip),
        ),
        "contabil/2025/b&c_1t2025.zip": build_zip(
            ("sheet.XLSX", workbook),
            ("broken.xlsx", "no workbook"),
            (
                "headless.xlsx",
                build_workbook('<row r="2"><c r="A2"><v>1</v></c></row>'),
            ),
        ),
        "contabil/2025/4T2024.zip": build_zip(("many.csv", large_csv)),
        "contabil/2025/cut_1T2025.zip": uncompressed_zip[:-30],
        "contabil/2025/flipped_1T2025.zip": uncompressed_zip.replace(b"MARK", b"DARK"),
        "contabil/2025/null_1T2025.zip": None,
        "contabil/2024/4-Trimestre.zip": b"",
        "contabil/2024/x3t_final.zip": uncompressed_zip,
        "contabil/2024/1T2024.zip": uncompressed_zip,
        "contabil/2023/4T2029.zip": uncompressed_zip,
        "unlisted.zip": build_zip(),
    }


def registry_files() -> dict[str, bytes | None]:
    current_csv = (
        f"{REGISTRY_HEADER}\n000001;00.000.000/0001-91;First;;M;;;;;;SP\n"
        " 000001 ;00000000000191; Last ;;;;;;;;\n"
        "000002;11444777000161;Second\n000003; ;Blank id\n"
        "000004;1;Long;;;;;;;;;\n000005;ISENTO;Junk"
    )
    return {
        "cadastro/current.csv": current_csv.encode("utf-8-sig"),
        "cadastro/old.csv": b"a; CNPJ ;RAZAO_SOCIAL;CNPJ;e;UF \n000001;2;Old;3;;RJ",
        "cadastro/bars.csv": b"registro|cd_cnpj|estado|ESTADO\n1|2|a|b",
        "cadastro/null.csv": None,
        "mirror/cadastro/latin.csv": b"reg_ans,nu_cnpj,nome_fantasia\n000002,191,Sa\xfade",
        "narrow/cadastro/narrow.csv": b"reg_ans;cnpj\n000001;9",
    }


def build_portal_tables() -> dict[str, list[dict]]:
    received_at = datetime(2025, 5, 1)
    return {
        "listing_pages": [
            {"url": f"{BASE_URL}/{path}", "html": html}
            for path, html in LISTING_PAGES.items()
        ],
        "archives": [
            {
                "url": f"{BASE_URL}/{path}",
                "content": content,
                "received_at": received_at,
            }
            for path, content in build_archives().items()
        ],
        "registry_files": [
            {"url": f"{BASE_URL}/{path}", "content": content}
            for path, content in registry_files().items()
        ],
    }
