"""Pure-Python reference loaders that process one file at a time, used to validate the Spark jobs."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from pathlib import Path
from statistics import fmean
from xml.dom import minidom

import pyarrow.parquet as pq

YEARS = ("2022", "2023", "2024")
STATE_HEADERS = ("state", "state_abbr", "stateabbr", "state_name")

Roles = namedtuple("Roles", "date value code state months")


def number(text):
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_month(text, formats):
    for pattern, date_format in formats.items():
        if text and re.fullmatch(pattern, text.strip(), re.ASCII):
            try:
                return datetime.strptime(text.strip(), date_format).strftime("%Y-%m")
            except ValueError:
                return None
    return None


NAMED_MONTH_FORMATS = {r"[A-Za-z]{3} \d{4}": "%b %Y"}
CSV_DATE_FORMATS = NAMED_MONTH_FORMATS | {
    r"\d{4}-\d\d": "%Y-%m",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def in_window(date):
    return date is not None and date[:4] in YEARS


def is_workbook(file):
    return file["file_name"].lower().endswith(".xlsx")


def read_csv(file):
    """Return the trimmed header and the data rows as dicts, omitting empty fields."""
    header_line, *data_lines = re.split(
        r"\r\n|\n|\r", file["content"].decode("utf-8-sig")
    )
    header = (
        [name.strip() for name in next(csv.reader([header_line]))]
        if header_line.strip()
        else []
    )
    rows = csv.reader(line for line in data_lines if line.strip())
    return header, [
        {name: field for name, field in zip(header, row) if field} for row in rows
    ]


def infer_column_roles(header):
    def find_first_column(predicate):
        return ([name for name in header if predicate(name.lower())] + [None])[0]

    yyyymm_columns = [name for name in header if re.fullmatch("[0-9]{6}", name)]
    return Roles(
        find_first_column(lambda name: name in ("date", "month")),
        find_first_column(lambda name: "sales" in name or "value" in name),
        find_first_column(lambda name: "naics" in name),
        find_first_column(lambda name: name in STATE_HEADERS),
        yyyymm_columns
        or [name for name in header if re.fullmatch("yy[0-9]{6}", name.lower())],
    )


def read_workbook(file):
    """Return the year sheets as ``{sheet: {(row, column): text}}``, or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(file["content"])):
        return None
    archive = zipfile.ZipFile(io.BytesIO(file["content"]))

    def read_elements(part, tag):
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    part_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        if sheet.getAttribute("name") in YEARS:
            grid = sheets[sheet.getAttribute("name")] = {}
            for cell in read_elements(part_paths[sheet.getAttribute("r:id")], "c"):
                letters, row = re.fullmatch(
                    r"([A-Z]+)(\d+)", cell.getAttribute("r")
                ).groups()
                column = sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(letters[::-1])
                )
                text = extract_text(cell, "v") or extract_text(cell, "t")
                if text := (
                    shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
                ):
                    grid[int(row) - 1, column - 1] = text
    return sheets


def detect_sheet_layout(year, grid):
    """Return the header row index and a ``{column: month}`` mapping, which is empty for a malformed sheet."""
    header_row = min(
        (row for (row, _), text in grid.items() if "jan" in text.lower()), default=None
    )
    labels = {
        column: text
        for (row, column), text in grid.items()
        if row == header_row and column >= 2
    }
    return header_row, {
        column: parse_month(text.strip().replace(".", ""), NAMED_MONTH_FORMATS)
        for column, text in labels.items()
        if year in text
    }


class ReferenceLoader:
    """Compute the expected loader results for a directory of landed files and lookup tables."""

    def __init__(self, folder: Path):
        def read_table(name):
            return pq.read_table(folder / f"{name}.parquet").to_pylist()

        self.level_files = read_table("level_files")
        self.rate_files = read_table("rate_files")
        self.rules = sorted(
            read_table("industry_crosswalk"), key=lambda rule: rule["priority"]
        )
        self.regions = defaultdict(set)
        for row in read_table("state_region_map"):
            for key_column in ("state_abbr", "state_name"):
                if row["region"] is not None and (
                    key := (row[key_column] or "").strip().upper()
                ):
                    self.regions[row["market_id"], key_column, key].add(row["region"])
        self.workbooks = {
            file["file_id"]: read_workbook(file)
            for file in self.level_files
            if is_workbook(file)
        }
        self.stacks = defaultdict(list)
        for file in sorted(self.rate_files, key=lambda file: file["file_name"]):
            merged_header = self.stacks[file["market_id"]]
            merged_header += [
                name for name in read_csv(file)[0] if name not in merged_header
            ]

    def industry(self, code):
        tokens = re.findall("[0-9]{3,5}", code or "")
        matched_groups = [
            rule["industry_group"]
            for rule in self.rules
            for token in tokens
            if rule["naics_prefix"]
            and token.startswith(tuple(rule["naics_prefix"].split("-")))
        ]
        return next(filter(None, matched_groups), None)

    def region(self, market, state):
        matches = [
            self.regions.get((market, key_column, state.upper()))
            for key_column in ("state_abbr", "state_name")
        ]
        return min(matches[0] or matches[1] or [None])

    def column_roles(self):
        feeds = {
            "levels": [file for file in self.level_files if not is_workbook(file)],
            "rates": self.rate_files,
        }
        for feed, files in feeds.items():
            for file in files:
                header = read_csv(file)[0]
                roles = infer_column_roles(header)
                is_usable = (
                    roles.date and roles.value
                    if feed == "levels"
                    else roles.state and roles.months
                )
                yield feed, file["file_id"], file["market_id"], len(header), *roles[
                    :4
                ], len(roles.months), bool(is_usable)

    def cells(self):
        for file in self.level_files:
            for sheet, grid in (self.workbooks.get(file["file_id"]) or {}).items():
                yield from (
                    (file["file_id"], file["market_id"], sheet, *position, text)
                    for position, text in grid.items()
                )

    def long_lines(self):
        for file in self.level_files:
            header, records = ([], []) if is_workbook(file) else read_csv(file)
            roles = infer_column_roles(header)
            for line_no, record in enumerate(
                records if roles.date and roles.value else [], 1
            ):
                industry = (
                    self.industry(record.get(roles.code))
                    if roles.code
                    else "Total Retail"
                )
                date = parse_month(record.get(roles.date), CSV_DATE_FORMATS)
                amount = number(record.get(roles.value))
                yield file["file_id"], file[
                    "market_id"
                ], line_no, date, industry, amount

    def wide_cells(self):
        for file in self.rate_files:
            roles = infer_column_roles(self.stacks[file["market_id"]])
            dates = {
                label: parse_month(f"{label[-6:-2]}-{label[-2:]}", CSV_DATE_FORMATS)
                for label in roles.months
            }
            for line_no, record in enumerate(
                read_csv(file)[1] if roles.state else [], 1
            ):
                for label, date in dates.items():
                    values = (
                        record.get(roles.state),
                        record.get(roles.code),
                        date,
                        number(record.get(label)),
                    )
                    yield file["file_id"], file["market_id"], line_no, label, *values

    def level_values(self, file):
        """Yield ``(code, industry, month, amount)`` for each value in a level file."""
        for sheet, grid in (self.workbooks.get(file["file_id"]) or {}).items():
            header, months = detect_sheet_layout(sheet, grid)
            for row in [
                row
                for row, column in grid
                if months and column == 0 and row >= header + 2
            ]:
                amounts = [number(grid.get((row, column))) for column in months]
                for month_amount in (
                    zip(months.values(), amounts) if set(amounts) != {None} else []
                ):
                    yield grid[row, 0], self.industry(grid[row, 0]), *month_amount
        header, records = ([], []) if is_workbook(file) else read_csv(file)
        roles = infer_column_roles(header)
        for record in records if roles.date and roles.value else []:
            industry = (
                self.industry(record.get(roles.code)) if roles.code else "Total Retail"
            )
            yield record.get(roles.code), industry, parse_month(
                record.get(roles.date), CSV_DATE_FORMATS
            ), number(record.get(roles.value))

    def deduplicated_levels(self):
        totals_by_key = defaultdict(lambda: defaultdict(float))
        for file in self.level_files:
            values = [
                ((code or "").strip(), *rest) for code, *rest in self.level_values(file)
            ]
            for _, industry, date, amount in (
                values if is_workbook(file) else set(values)
            ):
                if (
                    industry
                    and date
                    and in_window(date)
                    and (is_workbook(file) or amount is not None)
                ):
                    totals_by_key[file["market_id"], date, industry][
                        file["landed_at"], file["file_id"]
                    ] += (amount or 0)
        return [
            (*key, totals[max(totals)], max(totals)[1], len(totals))
            for key, totals in totals_by_key.items()
        ]

    def reconciliation(self):
        records = defaultdict(list)
        for file in self.level_files:
            records["levels", file["market_id"]] += [
                (file["file_id"], *record, "", True)
                for record in self.level_values(file)
            ]
        code_columns = {
            market: infer_column_roles(header).code
            for market, header in self.stacks.items()
        }
        for file_id, market, _, _, state, code, date, rate in self.wide_cells():
            industry = self.industry(code) if code_columns[market] else "Total Retail"
            state = (state or "").strip()
            records["rates", market].append(
                (file_id, code, industry, date, rate, state, self.region(market, state))
            )
        feeds = {"levels": self.level_files, "rates": self.rate_files}
        for key, file_count in Counter(
            (feed, file["market_id"]) for feed in feeds for file in feeds[feed]
        ).items():
            outcome_counts = [0] * 6
            unmapped_codes = {""}
            unmapped_states = {""}
            for _, code, industry, date, value, state, region in records[key]:
                conditions = [
                    not date,
                    not in_window(date or ""),
                    not industry,
                    not region,
                    value is None,
                    True,
                ]
                outcome_counts[conditions.index(True)] += 1
                unmapped_codes.add("" if industry else (code or "").strip())
                unmapped_states.add("" if region else state)
            files_without_records = file_count - len(
                {record[0] for record in records[key]}
            )
            yield *key, file_count, files_without_records, len(
                records[key]
            ), *outcome_counts, len(unmapped_codes) - 1, len(unmapped_states) - 1

    def levels(self):
        """Return ``(file_id, market_id, month, industry, amount)`` rows."""
        totals = defaultdict(float)
        for file in self.level_files:
            for _, industry, date, amount in (
                self.level_values(file) if is_workbook(file) else []
            ):
                totals[file["file_id"], file["market_id"], date, industry] += (
                    amount or 0
                )
        rows = [(*key, amount) for key, amount in totals.items()]
        rows += [
            (file_id, market, *values)
            for file_id, market, _, *values in self.long_lines()
        ]
        return [row for row in rows if None not in row and in_window(row[2])]

    def rates(self):
        """Return ``(market_id, month, state, region, industry, rate)`` rows."""
        rates_by_key = defaultdict(list)
        code_columns = {
            market: infer_column_roles(header).code
            for market, header in self.stacks.items()
        }
        for _, market, _, _, state, code, date, rate in self.wide_cells():
            industry = self.industry(code) if code_columns[market] else "Total Retail"
            state = (state or "").strip()
            key = market, date, state, self.region(market, state), industry
            if None not in key and in_window(date):
                rates_by_key[key] += [] if rate is None else [rate]
        return [
            (*key, round(fmean(rates), 9) if rates else None)
            for key, rates in rates_by_key.items()
        ]

    def errors(self):
        """Map each market to its first validation error, or None if it can be loaded."""
        errors_by_market = {}
        for market in {
            file["market_id"] for file in self.level_files + self.rate_files
        }:
            files = [file for file in self.level_files if file["market_id"] == market]
            workbooks = [
                self.workbooks[file["file_id"]] for file in files if is_workbook(file)
            ]
            roles = infer_column_roles(self.stacks.get(market, []))
            error_conditions = {
                "no_level_files": not files,
                "bad_workbook": None in workbooks,
                "bad_sheet": any(
                    not detect_sheet_layout(*sheet)[1]
                    for workbook in workbooks
                    for sheet in (workbook or {}).items()
                ),
                "no_rate_files": market not in self.stacks,
                "no_state_column": not roles.state,
                "no_month_columns": not roles.months,
            }
            errors_by_market[market] = next(
                (error for error, failed in error_conditions.items() if failed), None
            )
        return errors_by_market
