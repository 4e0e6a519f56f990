"""Sample input rows and files for tests. All schools, names, scores and data errors are synthetic."""

import io
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollmark.plans.models.layers import Layers
from rollmark.schools import GRADES
from rollmark.sources.tables import (
    ENROLLMENT_SCHEMA,
    HEAD_COUNTS,
    RESULTS_SCHEMA,
    SCHEMAS,
)

FIRST_DAY = datetime(2030, 8, 1, tzinfo=UTC)


def school(district, site, *head_counts) -> dict:
    """Build a raw enrollment row with head counts starting at grade 3."""
    return {
        "district_code": district,
        "site_code": site,
        **dict(zip(HEAD_COUNTS, head_counts, strict=False)),
    }


def result(
    code,
    subject="ELA",
    grade="03",
    advanced=10.0,
    proficient=20.0,
    name="A",
    **overrides,
) -> dict:
    """Build a raw assessment result row that is in scope by default."""
    return {
        "full_code": code,
        "school_name": name,
        "district_name": f"D{name}",
        "education_agency_type": "School",
        "indicator_subtype": subject,
        "grade_level": grade,
        "report_subgroup": "All",
        "advanced": advanced,
        "proficient": proficient,
        "indicator_value": 99.0,
        **overrides,
    }


def revision(
    revision_id: int,
    offset_hours: float,
    row: dict,
    change_type="upsert",
    delay_hours: float = 1,
) -> dict:
    """Build a revision of a result row, issued `offset_hours` after `FIRST_DAY`."""
    issued_at = FIRST_DAY + timedelta(hours=offset_hours)
    received_at = issued_at + timedelta(hours=delay_hours)
    return {
        "revision_id": revision_id,
        "issued_at": issued_at,
        "received_at": received_at,
        "change_type": change_type,
        **row,
    }


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def layers(spark: SparkSession, results: list[dict], enrollment: list[dict]) -> Layers:
    """Build the model layers from raw result and enrollment rows."""
    return Layers(
        make_df(spark, results, RESULTS_SCHEMA),
        make_df(spark, enrollment, ENROLLMENT_SCHEMA),
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write text or binary files to `output_dir` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


EXAMPLE_ENROLLMENT = [
    school("01I001", 105.0, 12, 0, 0, 0, 0, 100),
    school("02I002", 105.0, 20, 30, None, 0, 0, 0),
    school("03E003", 5.0, 6, 8, 10, 0, 0, 0),
    school("04I004", 110.0, 0, 0, 15, 0, 0, 0),
    school("05I005", 705.0, 0, 0, 0, 0, 0, 0, 80),
    school(None, None, 38, 38, 25, 0, 0, 100),
]
EXAMPLE_RESULTS = [
    result("01I001105", "ELA", "03", 10, 40, indicator_value=None),
    result("01I001105", "ELA", "08", 5, 15),
    result("01I001105", "Mathematics", "03", 0, 0),
    result("01I001105", "Mathematics", "08", 0, 0),
    result("02I002105", "ELA", "03", 10, 30, "B"),
    result("02I002105", "Mathematics", "03", None, 30, "B"),
    result("02I002105", "Mathematics", "04", 60, 40, "B"),
    result("03E003005", "ELA", "05", 5, 25, "C"),
    result("04I004110", "ELA", "05", 10, None, "E"),
    result("04I004110", "Mathematics", "05", name="E", report_subgroup="ELL"),
    result(
        "04I004110", "Mathematics", "05", name="E", education_agency_type="District"
    ),
    result("04I004110", "Science", "05", name="E"),
    result("04I004110", "Mathematics", "All", name="E"),
    result("04I004110", "Mathematics", "06", name="E"),
]
EXAMPLE_MART = [
    ("01I001105", "ELA", "A", "DA", 2, 2, 2600 / 112, 112, 112, "Complete"),
    ("01I001105", "Math", "A", "DA", 2, 2, 0.0, 112, 112, "Complete"),
    ("02I002105", "ELA", "B", "DB", 1, 2, 40.0, 20, 50, "Partial"),
    ("02I002105", "Math", "B", "DB", 1, 2, 100.0, 30, 50, "Partial"),
    ("03E003005", "ELA", "C", "DC", 1, 3, 30.0, 10, 24, "Severely Suppressed"),
    ("03E003005", "Math", None, None, 0, 3, None, None, 24, "No Data"),
    ("04I004110", "ELA", "E", "DE", 0, 1, None, None, 15, "No Data"),
    ("04I004110", "Math", None, None, 0, 1, None, None, 15, "No Data"),
]

CSV_HEADER = (
    "FullCode,SchoolName,DistrictName,EducationAgencyType,IndicatorSubtype,GradeLevel,ReportSubgroup,"
    "Advanced,Proficient,IndicatorValue"
)


def make_results_csv(rows: list[dict]) -> str:
    """Serialize result rows as CSV text. Values must not require quoting."""
    records = [
        ",".join("" if value is None else str(value) for value in row.values())
        for row in rows
    ]
    return "\n".join([CSV_HEADER, *records, ""])


EDGE_CASE_CSV_FILES = {
    "plain.csv": f"{CSV_HEADER}\n01E001105,A,D,School,ELA,03,All,10,20.5,7\n01E001105,A,D,School,ELA,03,All,10,20.5,7",
    "reordered (2).csv": (
        "\N{BYTE ORDER MARK}Notes,Basic,IndicatorValue,Proficient,Advanced,ReportSubgroup,GradeLevel,IndicatorSubtype,"
        'EducationAgencyType,DistrictName,"SchoolName",FullCode\r\n\r\n'
        'x,-1.5,*,41.2%,1e2,"",08,Mathematics,School,"O""Hare, East"," two\r\nlines\n\n\U0001f3eb ",28E270105\r\n'
        ',, 5,.5,"5",All,04,ELA,School,a\\b,#1,"02I002105"\r\n'
    ),
    "ragged+[1]%20.csv": (
        f'\n{CSV_HEADER}\nshort,row\nshort,row\n \n""\n03I003105,C,D,School,ELA,05,All,1,2,3\n,,,,,,,,,,\n'
    ),
    "renamed.csv": f"{CSV_HEADER.replace('GradeLevel', 'Grade')}\n04I004105,E,D,School,ELA,03,All,1,2,3\n",
    "repeated_header.csv": f"{CSV_HEADER},Advanced\n",
    "header_only.csv": f"{CSV_HEADER}\r\n",
    "blank_lines.csv": "\n\r\n",
    "empty.csv": "",
}

SHEET = "School Totals by Grade"
SHEET_HEADER = ["District Code", "School Code", *(f"GR {grade}" for grade in GRADES)]
MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """The XML of a cell from its attributes on, such as ` t="b"><v>1</v>`."""


def make_workbook(
    rows: list[list], sheet: str = SHEET, shared: bool = False, addresses: bool = True
) -> bytes:
    """Build an XLSX file with `sheet` as the second of two sheets. Use None to skip a cell and [] to skip a row."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return (
            f' t="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f' t="inlineStr"><is><t>{escape(value)}</t></is>'
        )

    def render_ref(address: str | int) -> str:
        return f' r="{address}"' if addresses else ""

    def render_row(row_number: int, values: list) -> str:
        populated = [
            (chr(ord("A") + col_index), value)
            for col_index, value in enumerate(values)
            if value is not None
        ]
        cells = "".join(
            f"<c{render_ref(f'{letter}{row_number}')}{render_cell(value)}</c>"
            for letter, value in populated
        )
        return f"<row{render_ref(row_number)}>{cells}</row>"

    def render_relationships(*relationships: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(relationships)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    rows_xml = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, start=1)
        if values
    )
    sheets_xml = f'<sheets><sheet name="Notes" r:id="r1"/><sheet name="{sheet}" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "/xl/a.xml"),
            ("worksheet", "b.xml"),
            ("sharedStrings", "s.xml"),
        ),
        "xl/a.xml": f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/b.xml": f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData/></worksheet>',
        "xl/s.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_enrollment_workbook(rows: list[dict], **options) -> bytes:
    """Build an XLSX workbook from raw enrollment rows."""
    return make_workbook(
        [[*SHEET_HEADER, "GR 09"], *(list(row.values()) for row in rows)], **options
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate two years of data for a small state, with frequent missing, invalid and duplicate values."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *alternatives, one_in: int = 25):
        return rng.choice(alternatives) if rng.randrange(one_in) == 0 else value

    def random_score() -> float | None:
        return maybe_corrupt(
            rng.choice([0, 12.5, 25, 50, rng.randrange(500) / 10]),
            None,
            math.nan,
            math.inf,
            -99.0,
            999.0,
        )

    def generate_result(
        code: str, agency: str, subject: str, grade: str, subgroup: str
    ) -> dict:
        return result(
            maybe_corrupt(code, None, code.lower(), f"{code} ", code[1:], ""),
            maybe_corrupt(subject, None, "ela", "Math", "", "Science"),
            maybe_corrupt(grade, None, "3", "HS"),
            random_score(),
            random_score(),
            school_name=maybe_corrupt(
                f"SCHOOL {code[-4:]}", None, "", "Ａ", "\U0001f3eb", "QUILLMERE MS"
            ),
            district_name=maybe_corrupt(
                "NETWORK" if code < "1" else code[:6], None, "network"
            ),
            education_agency_type=maybe_corrupt(agency, None, "SCHOOL", "State"),
            report_subgroup=maybe_corrupt(subgroup, None, "ALL", ""),
            indicator_value=random_score(),
            basic=random_score(),
            below_basic=random_score(),
        )

    def generate_year(districts: list[str]) -> tuple[list[dict], list[dict]]:
        results, enrollment = [], []
        for district in districts:
            for site in range(5, 5 + 25 * rng.randrange(3, 14), 25):
                grades_served = rng.sample(GRADES, rng.choice([1, 1, 1, 2, 3, 6]))
                counts = [
                    (
                        rng.choice([4, 9, 20, 50, 110, 150, 300])
                        if grade in grades_served
                        else 0
                    )
                    for grade in GRADES
                ]
                dirty_counts = [
                    maybe_corrupt(count, None, math.nan, -1, 0.5, 2.5, 3e9)
                    for count in counts
                ]
                dirty_district = maybe_corrupt(
                    district,
                    None,
                    district.lower(),
                    district[1:],
                    f" {district}",
                    one_in=8,
                )
                row = school(
                    dirty_district,
                    maybe_corrupt(
                        site, None, math.nan, site + 0.5, site * 100, -5, 3e9, one_in=12
                    ),
                    *dirty_counts,
                )
                enrollment += [row] * maybe_corrupt(1, 2, 3, one_in=8)
                for subject in ("ELA", "Mathematics"):
                    for grade in [*grades_served, "All"]:
                        for subgroup in ("All", "IEP", "Gifted"):
                            n_rows = maybe_corrupt(1, 0, 0, 2, 3, one_in=6)
                            results += [
                                generate_result(
                                    f"{district}{site:03d}",
                                    "School",
                                    subject,
                                    grade,
                                    subgroup,
                                )
                                for _ in range(n_rows)
                            ]
            for subject in ("ELA", "Mathematics"):
                results += [
                    generate_result(district, "District", subject, grade, "All")
                    for grade in GRADES
                ]
        return [*results, *rng.sample(results, 40), {}], [*enrollment, {}]

    results, enrollment = generate_year(
        ["01E001", "01I002", "02I003", "02I004", "17K005", "17K006", "28E270"]
    )
    prior_results, prior_enrollment = generate_year(
        ["01E001", "01I002", "02I003", "17K005", "33X007"]
    )
    change_types = ["upsert"] * 8 + ["delete"] * 3 + [None, "DELETE"]
    revisions = [
        revision(
            revision_id,
            rng.randrange(0, 72, 6),
            {
                **rng.choice(results[::7]),
                "advanced": random_score(),
                "proficient": random_score(),
            },
            rng.choice(change_types),
            rng.choice([-2, 1, 24, 24.001, 500]),
        )
        for revision_id in rng.sample(range(1000), 300)
    ]
    return {
        "raw_assessments": results,
        "raw_enrollment": enrollment,
        "prior_assessments": prior_results,
        "prior_enrollment": prior_enrollment,
        "assessment_revisions": revisions + rng.sample(revisions, 40),
        "assessment_files": [
            {"file_name": name, "file_text": text}
            for name, text in EDGE_CASE_CSV_FILES.items()
        ],
        "enrollment_workbooks": [
            {
                "file_name": "schools.xlsx",
                "file_bytes": make_enrollment_workbook(EXAMPLE_ENROLLMENT),
            },
            {"file_name": "damaged.xlsx", "file_bytes": b"no archive"},
        ],
    }
