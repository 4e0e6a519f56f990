"""Verify complementary suppression against the linear system defined by the marginal totals."""

import random
from itertools import combinations

import numpy as np

from rollmark.plans.analysis.queries import complementary_suppression
from rollmark.schools import GRADES
from tests import samples
from tests.samples import result, school


def is_solvable(district: str, cells: list[tuple], published: set[tuple]) -> bool:
    """Return whether the published totals uniquely determine any cell. Cells and totals are (code, grade) pairs."""
    codes, grades = (sorted(set(values)) for values in zip(*cells, strict=True))
    sums = [
        ((code, "All"), [cell for cell in cells if cell[0] == code]) for code in codes
    ]
    sums += [
        ((district, grade), [cell for cell in cells if cell[1] == grade])
        for grade in grades
    ]
    sums += [
        ((district, "All"), [total for total, _ in margin])
        for margin in (sums[: len(codes)], sums[len(codes) :])
    ]
    unknowns = cells + sorted({total for total, _ in sums} - published)
    matrix = np.array(
        [
            [(unknown in terms) - (unknown == total) for unknown in unknowns]
            for total, terms in sums
        ]
    )
    return bool(
        np.isclose(
            np.diag(np.linalg.pinv(matrix, 1e-9) @ matrix)[: len(cells)], 1
        ).any()
    )


def test_complementary_suppression_protects_every_cell_and_is_minimal(spark, tmp_path):
    rng, tables, enrollment = random.Random(1), {}, []
    for district in (f"01I{i:03d}" for i in range(150)):
        cells = []
        for site in range(rng.randint(1, 5)):
            suppressed_grades = rng.sample(
                GRADES[: rng.choice([3, 6])], rng.choice([1, 2, 2, 2, 3])
            )
            enrollment.append(
                school(
                    district,
                    site,
                    *(5 * (grade in suppressed_grades) for grade in GRADES),
                )
            )
            cells += [(f"{district}{site:03d}", grade) for grade in suppressed_grades]
        totals = {(district, "All")} | {
            total
            for code, grade in cells
            for total in ((code, "All"), (district, grade))
        }
        tables[district] = cells, {
            total for total in sorted(totals) if rng.random() < 0.8
        }
    results = [
        result(
            code,
            grade=grade,
            education_agency_type="District" if code == district else "School",
        )
        for district, (_, published) in tables.items()
        for code, grade in published
    ]
    data_dir = samples.write_tables(
        tmp_path,
        raw_assessments=results * 2,
        raw_enrollment=enrollment + enrollment[:9],
    )
    rows = complementary_suppression(spark, data_dir).collect()

    for district, (cells, published) in tables.items():
        district_rows = [row for row in rows if row.entity_code.startswith(district)]
        assert sorted((row.entity_code, row.grade) for row in district_rows) == sorted(
            published
        )
        for row in district_rows:
            terms = [
                code
                for code, grade in cells
                if code.startswith(row.entity_code) and row.grade in ("All", grade)
            ]
            assert row.n_hidden == len(terms)
        suppressed_totals = {
            (row.entity_code, row.grade) for row in district_rows if row.is_withheld
        }
        assert not is_solvable(district, cells, published - suppressed_totals)
        smaller_subsets = (
            combinations(published, len(suppressed_totals) - 1)
            if suppressed_totals
            else ()
        )
        assert all(
            is_solvable(district, cells, published - set(subset))
            for subset in smaller_subsets
        )


def test_no_totals_are_suppressed_without_suppressed_cells(spark, empty_dir):
    assert complementary_suppression(spark, empty_dir).isEmpty()
