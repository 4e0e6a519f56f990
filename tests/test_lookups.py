"""Test the lookup queries on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollmark.catalog import all_queries
from rollmark.plans.lookups.listings import subject_imbalance, typically_sized_schools
from rollmark.schools import SUBGROUPS
from tests import samples
from tests.comparison import assert_rows
from tests.samples import result, revision, school

A, B = "01I001105", "02I002005"
# A has duplicate results and B has two enrollment rows. Two more schools have a null code, and one row is a total.
TABLES = {
    "raw_enrollment": [
        school("01I001", 105, 40, 8),
        school("02I002", 5, 0, 0, 0, 300),
        school("02I002", 5, 0, 0, 0, 310),
        school(None, 7, 6),
        school(None, 1050, 7),
        school(None, None, 999),
    ],
    "raw_assessments": [
        *[result(A)] * 2,
        *[result(A, grade="04", advanced=None)] * 2,
        result(B, "Mathematics", "06", 0, 0, "B"),
        result(None),
        result(A, "Science", "05"),
        result("01I001", education_agency_type="District"),
        result("000000", education_agency_type="State", below_basic=5.0, basic=25.0),
    ],
    "assessment_revisions": [revision(1, 0, result(B))] * 2,
    "prior_enrollment": [school("01I001", 105, 30, 12)],
    "prior_assessments": [result(A, grade="04", advanced=5)],
}
SHEET = [
    ("01I001", 105, 40, 8, *[None] * 8),
    ("02I002", 5, 0, 0, 0, 300, *[None] * 6),
    ("02I002", 5, 0, 0, 0, 310, *[None] * 6),
    (None, 7, 6, *[None] * 9),
    (None, 1050, 7, *[None] * 9),
    (None, None, 999, *[None] * 9),
]
CLASSES = [
    (A, "03", 40),
    (A, "04", 8),
    (B, "06", 300),
    (B, "06", 310),
    (None, "03", 6),
    (None, "03", 7),
]
DIRECTORY = [
    (A, "ELA", "A", "DA", 2, 4, 30.0, 80, 96, "Partial"),
    (B, "Math", "B", "DB", 2, 2, 0.0, 610, 610, "Complete"),
    (A, "Math", None, None, 0, 2, None, None, 48, "No Data"),
    (B, "ELA", None, None, 0, 2, None, None, 610, "No Data"),
    (None, "ELA", None, None, 0, 2, None, None, 13, "No Data"),
    (None, "Math", None, None, 0, 2, None, None, 13, "No Data"),
]
SORTED_LOOKUPS = {"district_listing", "follow_up_list"}
EXPECTED = {
    "school_size_buckets": [
        (A, 48, "1) <50"),
        (B, 310, "4) 300-599"),
        (None, 13, "1) <50"),
    ],
    "withheld_students": [
        (A, "ELA", 8),
        (A, "Math", 48),
        (B, "ELA", 310),
        (B, "Math", 0),
        (None, "ELA", 13),
        (None, "Math", 13),
    ],
    "rates_for_publication": [
        (A, "ELA", "Partial", 30.0),
        (B, "Math", "Complete", 0.0),
        *(
            (*key, "No Data", None)
            for key in [(A, "Math"), (B, "ELA"), (None, "ELA"), (None, "Math")]
        ),
    ],
    "school_captions": [
        (A, "ELA", f"A (DA, {A})"),
        (B, "Math", f"B (DB, {B})"),
        *(
            (*key, None)
            for key in [(A, "Math"), (B, "ELA"), (None, "ELA"), (None, "Math")]
        ),
    ],
    "site_numbers": [
        (105.0, 1, "105", False),
        (5.0, 2, "5", False),
        (7.0, 1, "7", False),
        (1050.0, 1, "1050", False),
    ],
    "padded_sites": [("105", 2, 105, 1050), ("005", 1, 5, 5), ("007", 1, 7, 7)],
    "class_sizes": [
        ("03", 53, 6, 40, 53 / 3),
        ("04", 8, 8, 8, 8.0),
        ("06", 610, 300, 310, 305.0),
    ],
    "small_classes": [("01", 2, 1, 8), ("02", 2, 0, None), (None, 2, 2, 13)],
    "above_average_classes": [
        (B, "06", 300, 300 - 671 / 6),
        (B, "06", 310, 310 - 671 / 6),
    ],
    "students_per_stage": [
        ("01I001", "elementary", 48),
        ("02I002", "middle", 610),
        (None, "elementary", 13),
    ],
    "grade_spans": [("03", "04", 1), ("06", "06", 1), ("03", "03", 1)],
    "largest_and_smallest_districts": [
        ("largest", "02I002", 610, 1),
        ("largest", "01I001", 48, 2),
        ("smallest", "01I001", 48, 1),
        ("smallest", "02I002", 610, 2),
    ],
    "opened_schools": [
        (B, 0, 0, 0, 300, None, None),
        (B, 0, 0, 0, 310, None, None),
        (None, 6, *[None] * 5),
        (None, 7, *[None] * 5),
    ],
    "results_per_agency_type": [("School", 7), ("District", 1), ("State", 1)],
    "label_combinations": [
        *((agency, "ELA", "03", "All") for agency in ("School", "District", "State")),
        *(
            ("School", *labels, "All")
            for labels in [("ELA", "04"), ("Mathematics", "06"), ("Science", "05")]
        ),
    ],
    "subject_labels": [
        ("ELA", 7, "ELA"),
        ("Mathematics", 1, "Math"),
        ("Science", 1, None),
    ],
    "publishers_per_subject": [
        (subject, 1, 1, 1) for subject in ("ELA", "Mathematics", "Science")
    ],
    "district_directory": [("01I001", "DA")],
    "statewide_levels": [("ELA", "03", "All", 5.0, 25.0, 20.0, 10.0)],
    "science_and_history_results": [(A, "Science", "05", 30.0)],
    "half_scored_results": [
        (A, "A", "DA", "School", "ELA", "04", "All", None, 20.0, 99.0)
    ]
    * 2,
    "unbalanced_results": [("000000", "ELA", "03", "All", 60.0, 50.0)],
    "advanced_shares": [
        *[(A, "ELA", "03", 1 / 3), (A, "ELA", "04", None)] * 2,
        (B, "Math", "06", None),
        (None, "ELA", "03", 1 / 3),
    ],
    "results_per_school": [(A, 5), (B, 1), (None, 0)],
    "revisions_per_school": [(A, 0), *[(B, 2), (None, 0)] * 2],
    "name_lengths": [(1, 9)],
    "follow_up_list": [
        (B, "ELA", "No Data", 310),
        (A, "Math", "No Data", 48),
        (None, "ELA", "No Data", 13),
        (None, "Math", "No Data", 13),
        (A, "ELA", "Partial", 8),
    ],
    "surprising_schools": [
        (B, "ELA", None, None, 0, 2, None, None, 610, "No Data"),
        (B, "Math", "B", "DB", 2, 2, 0.0, 610, 610, "Complete"),
    ],
    "unmatched_sample": [(None, 0)] * 2,
    "grade_shares": [("03", 3, 53, 7.9), ("04", 1, 8, 1.2), ("06", 2, 610, 90.9)],
    "county_grade_shares": [
        ("03", "01", 1, 40, 83.3),
        ("04", "01", 1, 8, 16.7),
        ("06", "02", 2, 610, 100.0),
        ("03", None, 2, 13, 100.0),
    ],
    "statewide_growth": [(2, 42, 6, 671)],
    "district_growth": [("01I001", 42, 48)],
    "history_of_withheld_cells": [
        (A, "ELA", "04", True, 25.0),
        (A, "Math", "03", True, None),
        (A, "Math", "04", True, None),
        (B, "ELA", "06", False, None),
        (None, "ELA", "03", False, None),
        (None, "Math", "03", False, None),
    ],
    "loaded_head_counts": SHEET,
    "replaced_head_counts": SHEET,
    "head_counts_of_all_grades": [
        (district, site, f"{grade:02}", students)
        for district, site, *counts in SHEET
        for grade, students in enumerate(counts, start=3)
    ],
    "class_size_quantiles": [
        ("03", 3, 6.2, 6.5, 7.0, 23.5, 33.4),
        ("04", 1, *[8.0] * 5),
        ("06", 2, 301.0, 302.5, 305.0, 307.5, 309.0),
    ],
    "expected_subgroup_results": [
        (*served, subgroup) for served in CLASSES for subgroup in SUBGROUPS
    ],
    "served_grades_of_both_years": [
        ("prior", A, "03", 30),
        ("prior", A, "04", 12),
        *(("current", *served) for served in CLASSES),
    ],
    "district_listing": DIRECTORY,
    "coverage_ratios_per_school": [
        (*DIRECTORY[0], 0.5, 80 / 96),
        (*DIRECTORY[1], 1.0, 1.0),
        *((*row, 0.0, 0.0) for row in DIRECTORY[2:]),
    ],
    "grade_rates": [
        ("prior", "ELA", "04", 25.0),
        ("current", "ELA", "03", 30.0),
        ("current", "Math", "06", 0.0),
        *(
            ("prior", *cell, None)
            for cell in [("ELA", "03"), ("Math", "03"), ("Math", "04")]
        ),
        *(
            ("current", *cell, None)
            for cell in [("ELA", "04"), ("ELA", "06"), ("Math", "03"), ("Math", "04")]
        ),
    ],
    "tier_transitions": [
        ("ELA", "Partial", 0, 1, 0, 0, 0),
        ("ELA", None, 0, 0, 0, 1, 0),
        ("Math", "No Data", 0, 0, 0, 1, 0),
        ("Math", None, 1, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield a future for each lookup. They run concurrently because a single lookup leaves most cores idle."""
    data_dir = samples.write_tables(tmp_path_factory.mktemp("lookups"), **TABLES)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda key: all_queries()[key](spark, data_dir).toArrow(), name
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_lookup_returns_expected_rows(answers, name):
    assert_rows(answers[name].result(), EXPECTED[name], ordered=name in SORTED_LOOKUPS)


def test_subject_imbalance_requires_both_subjects_complete(spark, worked_dir):
    assert_rows(subject_imbalance(spark, worked_dir), [("01I001105", 2600 / 112)])


def test_typically_sized_schools_are_nearest_to_mean_of_complete_schools(
    spark, tmp_path
):
    # The four Complete schools have a mean of 30 students. The fifth has no result.
    sizes = {101: 50, 102: 40, 103: 20, 104: 10, 105: 900}
    data_dir = samples.write_tables(
        tmp_path,
        raw_enrollment=[school("01I001", site, size) for site, size in sizes.items()],
        raw_assessments=[result(f"01I001{site}") for site in (101, 102, 103, 104)],
    )
    expected = [
        ("01I001102", "A", 40, 10.0, 1),
        ("01I001103", "A", 20, 10.0, 2),
        ("01I001101", "A", 50, 20.0, 3),
    ]
    assert_rows(typically_sized_schools(spark, data_dir, k=3), expected)
