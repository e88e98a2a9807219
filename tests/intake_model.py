"""Pure-Python reference implementation of the intake rules, used as a test oracle."""

import hashlib
import io
import re
import zipfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

from quarterlens.sources.archives import GENERIC_HEADERS
from quarterlens.sources.registry_files import (
    ENRICHMENT_HEADERS,
    ID_MAP_HEADERS,
    LOAD_COLUMNS,
)
from tests.support import read_rows


def parse_amount(text):
    cleaned = re.sub(r"[R$\s]", "", text or "").replace(",", ".")
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned
    )
    value = (
        Decimal(cleaned) if is_number and abs(float(cleaned)) < 10**18 else Decimal(0)
    )
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def extract_hrefs(html):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            values = [value or "" for name, value in attributes if name == "href"]
            hrefs.extend(values[:1] if tag == "a" else [])

    AnchorParser().feed(html or "")
    return hrefs


def detect_encoding(content):
    try:
        return (
            "utf-8-bom" if content.decode() != content.decode("utf-8-sig") else "utf-8"
        )
    except UnicodeDecodeError:
        return "latin-1"


def parse_delimited(content, delimiter):
    text = content.decode(
        "latin-1" if detect_encoding(content) == "latin-1" else "utf-8-sig"
    )
    records, fields, state = [], [""], "line start"
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == delimiter:
            fields, state = [*fields, ""], "field start"
        elif char == "\n":
            records += [[field or None for field in fields]] * (state != "line start")
            fields, state = [""], "line start"
        elif char + next_char != "\r\n":
            fields[-1], state = fields[-1] + char, "plain"
    # EOF also terminates a record, even inside an unclosed quoted field.
    return records + [[field or None for field in fields]] * (state != "line start")


def parse_sheet(content):
    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    workbook = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: minidom.parseString(workbook.read(name)) for name in workbook.namelist()
    }
    strings = parts.get("xl/sharedStrings.xml")
    shared = (
        [get_text(item, "t") for item in strings.getElementsByTagName("si")]
        if strings
        else []
    )
    grid = defaultdict(lambda: [None] * 26)
    for cell in parts["xl/worksheets/sheet1.xml"].getElementsByTagName("c"):
        cell_ref = cell.getAttribute("r")
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared[int(value)] if cell.getAttribute("t") == "s" else value
        grid[int(cell_ref[1:])][ord(cell_ref[0]) - ord("A")] = value or None
    return [grid[row_no] for row_no in range(1, max(grid, default=0) + 1)]


def find_column_index(header, aliases):
    lowered = [(name or "").lower() for name in header]
    for alias in aliases:
        if alias in lowered:
            return max(index for index, name in enumerate(lowered) if name == alias)
    return None


def detect_layout(header):
    value_index = find_column_index(header, ["vl_saldo_final", "vl_saldo_inicial"])
    if None not in (
        value_index,
        find_column_index(header, ["reg_ans"]),
        find_column_index(header, ["descricao"]),
    ):
        account_index = find_column_index(header, ["cd_conta_contabil"])
        return "accounting", {
            "id": find_column_index(header, ["reg_ans"]),
            "value": value_index,
            "account": account_index,
        }
    indices = {
        role: find_column_index(header, aliases)
        for role, aliases in GENERIC_HEADERS.items()
    }
    return ("unknown", {}) if None in indices.values() else ("generic", indices)


def select_fields(records, indices):
    """Yield (record number, fields at ``indices``), skipping records longer than the header."""
    for record_no, record in enumerate(records[1:], 1):
        if len(record) <= len(records[0]):
            yield record_no, {
                name: dict(enumerate(record)).get(i) for name, i in indices.items()
            }


def extract_data_files(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        files = {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except Exception:
        return None
    return {
        name: data
        for name, data in files.items()
        if re.search(r"(?i)\.(csv|txt|xlsx)\Z", name)
    }


def is_spreadsheet(name):
    return name.lower().endswith(".xlsx")


def parse_member_records(name, content):
    """Return the delimiter and records of an archive member that matches a known layout."""
    if is_spreadsheet(name):
        candidates = [
            (
                None,
                parse_sheet(content) if zipfile.is_zipfile(io.BytesIO(content)) else [],
            )
        ]
    else:
        candidates = (
            (delimiter, parse_delimited(content, delimiter)) for delimiter in ";,\t|"
        )
    for delimiter, records in candidates:
        if records and detect_layout(records[0])[0] != "unknown":
            return delimiter, records
    return None, [[]]


def detect_and_transcode(content):
    """Return the detected charset and the content as UTF-8 (None if it cannot be decoded)."""

    def has_known_layout(charset):
        return parse_member_records(
            ".csv", content.decode(charset, "replace").encode()
        )[0]

    def score_charset(charset):
        return len(
            re.findall("(?i)[áàâãçéêíóôõú\xa0]", content.decode(charset, "replace"))
        )

    candidates = [*filter(has_known_layout, ("utf-16le", "utf-16be"))]
    candidates += ["utf-8"] * (detect_encoding(content) != "latin-1")
    candidates += [
        "cp850" if score_charset("cp850") > score_charset("cp1252") else "windows-1252"
    ]
    try:
        return candidates[0], content.decode(candidates[0]).encode()
    except UnicodeDecodeError:
        return candidates[0], None


class IntakeReferenceModel:
    """Computes the expected rows of each intake query, with one method per query."""

    def __init__(self, data_dir):
        self.pages = {
            row["url"]: extract_hrefs(row["html"])
            for row in read_rows(data_dir, "listing_pages")
        }
        self.fetched = {
            row["url"]: row["content"] for row in read_rows(data_dir, "archives")
        }
        self.registry = {
            row["url"]: row["content"] or b""
            for row in read_rows(data_dir, "registry_files")
        }
        self.files = {
            url: extract_data_files(content) for url, content in self.fetched.items()
        }
        self.members = [
            (url, name, content, *parse_member_records(name, content))
            for url, files in self.files.items()
            for name, content in (files or {}).items()
        ]
        self.expenses = list(self._expense_rows(self.members))

    def listing_links(self):
        for url, links in self.pages.items():
            csv_positions = [
                i for i, href in enumerate(links, 1) if href.endswith(".csv")
            ]
            for position, href in enumerate(links, 1):
                yield {
                    "url": url,
                    "place": position,
                    "href": href,
                    "is_year_folder": bool(re.fullmatch("[0-9]{4}/", href)),
                    "is_first_csv": csv_positions[:1] == [position],
                }

    def archive_manifest(self):
        period_by_url = {}
        for root in (url for url in self.pages if url.endswith("/contabil/")):
            for year in (
                href for href in self.pages[root] if re.fullmatch("[0-9]{4}/", href)
            ):
                for href in self.pages.get(root + year, []):
                    match = (
                        re.search(r"(?i)(?P<q>[0-9])T(?P<y>[0-9]{4})\.zip\Z", href)
                        or re.fullmatch(r"(?i)(?P<q>[0-9])-?trimestre\.zip", href)
                        or re.search(
                            r"(?i)(?P<y>[0-9]{4})[_-](?P<q>[0-9])[_-]?trimestre\.zip\Z",
                            href,
                        )
                        or (
                            href.endswith(".zip")
                            and re.search("(?P<q>[0-9])[Tt]", href)
                        )
                    )
                    if match and match["q"] in "1234":
                        period = match.groupdict().get("y", year[:4]), match["q"]
                        period_by_url[root + year + href] = tuple(map(int, period))
        periods_desc = sorted(set(period_by_url.values()), reverse=True)
        for url, period in period_by_url.items():
            rank = periods_desc.index(period) + 1
            yield {
                "url": url,
                "ano": period[0],
                "trimestre": period[1],
                "period_rank": rank,
            }

    def pending_archives(self):
        for row in self.archive_manifest():
            url, _ = row["url"], row.pop("period_rank")
            if url not in self.fetched:
                yield row | {"reason": "missing"}
            elif self.files[url] is None:
                yield row | {"reason": "broken" if self.fetched[url] else "empty"}

    def archive_members(self):
        for url, name, content, _, _ in self.members:
            yield {
                "url": url,
                "member": name,
                "kind": name.lower().rpartition(".")[2],
                "size_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "encoding": None if is_spreadsheet(name) else detect_encoding(content),
            }

    def detect_member_layouts(self):
        for url, name, _, delimiter, (header, *body) in self.members:
            layout, indices = detect_layout(header)
            profile = {
                "delimiter": delimiter,
                "records": len(body),
                "long_records": sum(len(record) > len(header) for record in body),
                "short_records": sum(len(record) < len(header) for record in body),
            }
            for role in ("id", "name", "value", "account"):
                profile[f"{role}_column"] = dict(enumerate(header)).get(
                    indices.get(role)
                )
            if not is_spreadsheet(name):
                profile = dict.fromkeys(profile) if layout == "unknown" else profile
                yield {"url": url, "member": name, "layout": layout, **profile}

    def read_expense_members(self):
        return [row for row in self.expenses if not is_spreadsheet(row["member"])]

    def read_members_any_encoding(self):
        for url, name, content, _, _ in self.members:
            charset, text = (
                (None, None) if is_spreadsheet(name) else detect_and_transcode(content)
            )
            if text:
                member = (url, name, text, *parse_member_records(name, text))
                yield from (
                    row | {"encoding": charset} for row in self._expense_rows([member])
                )

    def read_spreadsheet_members(self):
        return [row for row in self.expenses if is_spreadsheet(row["member"])]

    def skipped_archive_files(self):
        for url in (url for url, files in self.files.items() if files is None):
            yield {"url": url, "member": None, "problem": "unreadable archive"}
        for url, name, content, _, records in self.members:
            if is_spreadsheet(name) and not zipfile.is_zipfile(io.BytesIO(content)):
                yield {"url": url, "member": name, "problem": "unreadable spreadsheet"}
            elif not records[0]:
                yield {"url": url, "member": name, "problem": "unknown layout"}

    def stream_archive_intake(self):
        for url, files in self.files.items():
            amounts = [row["amount"] for row in self.expenses if row["url"] == url]
            yield {
                "url": url,
                "status": "unreadable" if files is None else "read",
                "data_members": len(files or {}),
                "expense_rows": len(amounts),
                "amount_sum": sum(amounts, Decimal("0.00")),
            }

    def registry_id_map(self):
        current_urls = [
            page + next((href for href in links if href.endswith(".csv")), "none")
            for page, links in self.pages.items()
            if page.endswith("/cadastro/")
        ]
        id_map = {}
        for url in sorted(set(current_urls) & set(self.registry)):
            for _, record in self._by_alias(url, ";,\t", ID_MAP_HEADERS):
                record = {name: (value or "").strip() for name, value in record.items()}
                if all(record.values()):
                    id_map[record["reg_ans"]] = record | {"url": url}
        return list(id_map.values())

    def read_registry_by_alias(self):
        for url in self.registry:
            for record_no, record in self._by_alias(url, ";,\t|", ENRICHMENT_HEADERS):
                digits = re.sub("[^0-9]", "", record["cnpj"] or "")
                yield record | {
                    "url": url,
                    "record_no": record_no,
                    "cnpj": digits or None,
                }

    def read_registry_by_position(self):
        for url, content in self.registry.items():
            records = parse_delimited(content, ";") or [[]]
            header = [(name or "").strip() for name in records[0]]
            indices = {
                field: next(
                    (header.index(name) for name in aliases if name in header),
                    default_pos - 1,
                )
                for field, (aliases, default_pos) in LOAD_COLUMNS.items()
            }
            if detect_encoding(content) != "latin-1" and max(indices.values()) < len(
                header
            ):
                for record_no, record in select_fields(records, indices):
                    yield record | {"url": url, "record_no": record_no}

    def ingest_latest_quarters(self):
        manifest = {
            row["url"]: row
            for row in self.archive_manifest()
            if row["period_rank"] <= 3
        }
        id_map = {row["reg_ans"]: row for row in self.registry_id_map()}
        totals = defaultdict(Decimal)
        for row in (row for row in self.expenses if row["url"] in manifest):
            period = manifest[row["url"]]["ano"], manifest[row["url"]]["trimestre"]
            totals[row["filer_id"], row["filed_name"], *period] += row["amount"]
        for (filer_id, name, year, quarter), total in totals.items():
            operator = id_map.get(filer_id, {"cnpj": filer_id, "razao_social": name})
            yield {
                "filer_id": filer_id,
                "filed_name": name,
                "ano": year,
                "trimestre": f"{quarter}T",
                "cnpj": re.sub("[^0-9]", "", operator["cnpj"]),
                "razao_social": operator["razao_social"],
                "valor_despesas": total,
            }

    def _by_alias(self, url, delimiters, aliases):
        for delimiter in delimiters:
            records = parse_delimited(self.registry[url], delimiter)
            if records and len(records[0]) > 1:
                indices = {
                    field: find_column_index(records[0], names)
                    for field, names in aliases.items()
                }
                is_usable = sum(index is not None for index in indices.values()) >= 3
                return select_fields(records, indices) if is_usable else []
        return []

    def _expense_rows(self, members):
        for url, name, _, _, records in members:
            layout, indices = detect_layout(records[0])
            for record_no, record in select_fields(records, indices):
                filer_id = (record["id"] or "").strip()
                is_expense = layout == "generic" or (record["account"] or "")[:2] in (
                    "41",
                    "42",
                )
                if filer_id and is_expense:
                    yield {
                        "url": url,
                        "member": name,
                        "record_no": record_no,
                        "filer_id": filer_id,
                        "filed_name": (
                            record.get("name", f"Operadora {filer_id}") or ""
                        ).strip(),
                        "amount": parse_amount(record["value"]),
                    }
