import json
import random
from collections import Counter

import pytest

from marketlens.evaluation.matching import MATCH_STAGES, compare_results
from marketlens.operators.diff import Tolerance
from marketlens.session import create_literal_df
from tests.brute_force import match_stage
from tests.support import rows

# Synthetic test cases: (expected result, agent result, first matching stage).
CASES = [
    ("[]", " [ ] ", "strict"),
    ("[{}]", "[{ }]", "strict"),
    ("[]", "[{}]", None),
    (None, None, None),
    ("to do", "to do", None),
    ('{"a": 1}', '{"a": 1}', None),
    ('[{"a": 1}]', '{"a": 1}', None),
    ('[{"a": 1, "b": "é"}]', '[{"a":"1.0","b":"\\u00e9"}]', "strict"),
    ('[{"a": 0, "b": 100}]', '[{"a": -0.0, "b": 1E2}]', "strict"),
    ('[{"a": true}]', '[{"a": "true"}]', "strict"),
    ('[{"a": true}]', '[{"a": 1}]', None),
    ('[{"a": null}]', '[{"a": "null"}]', None),
    ('[{"a": null}]', '[{"a": ""}]', None),
    ('[{"a": null}]', "[{}]", None),
    ('[{"a": 7}]', '[{"a": "007"}]', None),
    ('[{"a": 7}]', '[{"a": "7\\n"}]', None),
    ('[{"a": "SP"}]', '[{"a": "sp"}]', None),
    ('[{"a": 1}]', '[{"A": 1}]', "column_tolerant"),
    ('[{"a": 1, "b": 2}]', '[{"b": 2, "a": 1}]', "column_tolerant"),
    ('[{"a": 1, "b": 2}]', '[{"a": 2, "b": 1}]', "column_tolerant"),
    ('[{"a": 1, "b": 1}]', '[{"a": 1, "b": 2}]', None),
    ('[{"a": 1}, {"a": 2}]', '[{"a": 2}, {"a": 1}]', "column_tolerant"),
    ('[{"a": 1}, {"a": 2}]', '[{"a": 1}, {"b": 2}]', None),
    ('[{"a": 1}, {"b": 2}]', '[{"y": 2}, {"x": 1}]', "column_tolerant"),
    ('[{"a": 1, "b": null}, {"a": 2, "b": 3}]', '[{"a": 1}, {"a": 2, "b": 3}]', None),
    (
        '[{"a": "x"}, {"a": "x"}, {"a": "y"}]',
        '[{"a": "x"}, {"a": "y"}, {"a": "y"}]',
        None,
    ),
    (
        '[{"k": "a", "v": 1}, {"k": "b", "v": 2}]',
        '[{"k": "a", "v": 2}, {"k": "b", "v": 1}]',
        None,
    ),
    ('[{"a": 10000}]', '[{"a": 10001}]', "approximate"),
    ('[{"a": 10000}]', '[{"a": 9999}]', "approximate"),
    ('[{"a": 9999}]', '[{"a": 10000}]', None),
    ('[{"a": 0}]', '[{"a": 1e-9}]', "approximate"),
    ('[{"a": 0}]', '[{"a": 2e-9}]', None),
    ('[{"id": 9007199254740992}]', '[{"id": "9007199254740993"}]', "approximate"),
    ('[{"a": 1e20}]', '[{"a": 100000000000000000000}]', "strict"),
    ('[{"a": 90071992547409.93}]', '[{"a": 90071992547409.94}]', "approximate"),
    ('[{"a": 9007199254740993}]', '[{"a": 9007199254740993.0}]', "strict"),
    ('[{"a": 1e23}]', '[{"a": 100000000000000000000000}]', "strict"),
    ('[{"a": 0.5}]', '[{"a": 0.00500000000000000000000E+2}]', "strict"),
    ('[{"a": 0}]', '[{"a": -0.0e999}]', "strict"),
    ('[{"a": 0}]', '[{"a": 1e-400}]', "approximate"),
    ('[{"a": 1e400}]', '[{"a": 2e400}]', None),
    ('[{"a": 1e400}]', '[{"a": 1e600}]', None),
    ('[{"a": 1e400}]', '[{"a": -1e400}]', None),
    ('[{"a": 1e400}]', '[{"a": "1e400"}]', "strict"),
    ('[{"a": 1e400}]', '[{"a": "Infinity"}]', None),
    ('[{"a": -1e499}]', '[{"a": -9.99999e498}]', "approximate"),
    ('[{"a": 1}]', '[{"a": 1, "a": 2}]', None),
    ('[{"a": 2, "b": 3}]', '[{"a": 1, "b": 3, "a": 2}]', "strict"),
    ('[{"k:1": "x\\": -2"}]', '[{"k:1":"x\\": -2"}]', "strict"),
    ('[{"id": "12e4567"}]', '[{"id": "13e4567"}]', None),
    ('[{"a": 100, "b": 100.001}]', '[{"x": 100.001, "y": 100}]', "column_tolerant"),
    # Sort-based matching pairs these rows incorrectly.
    (
        '[{"a": 100, "b": 1}, {"a": 100.004, "b": 2}]',
        '[{"a": 100.005, "b": 1}, {"a": 100.001, "b": 2}]',
        "approximate",
    ),
]

VALUE_SETS = [
    [0, 1],
    [100, 100.006, 100.012, 100.018],
    [1, 2, "x", None, 2.0001],
    [2**53, 2**53 + 1, f"{2**53 + 1}.0", 1e23, 10**23, 10**23 + 1],
    ["1e400", "10E+399", "1.00006e400", "-1e400", "1e-400", 0],
]


def get_match_stages(spark, pairs, **options):
    expected = [(question_id, pair[0]) for question_id, pair in enumerate(pairs)]
    actual = [(question_id, pair[1]) for question_id, pair in enumerate(pairs)]
    comparison_df = compare_results(
        create_literal_df(spark, actual, "question_id int, agent_result string"),
        create_literal_df(spark, expected, "question_id int, expected_result string"),
        **options,
    )
    return [match for _, match in rows(comparison_df, "question_id", "match")]


def rename_and_shuffle_table(table, rng):
    """Return a copy of the table with renamed columns and random row and column order."""
    columns = sorted({column for row in table for column in row})
    column_order = rng.sample(columns, len(columns))
    renamed = [
        {f"c{n}": row[column] for n, column in enumerate(column_order) if column in row}
        for row in table
    ]
    return rng.sample(renamed, len(renamed))


def generate_random_table_pair(rng):
    """Generate two small JSON tables from a few similar values, so many pairings are plausible."""
    values = rng.choice(VALUE_SETS)
    columns = "abcd"[: rng.randint(1, 4)]
    domains = {
        column: rng.choice([values, values, values, ["x", "y", "z", None]])
        for column in columns
    }
    expected = [
        {
            column: rng.choice(domains[column])
            for column in columns
            if rng.random() > 0.03
        }
        for _ in range(rng.randint(1, 6))
    ]
    actual = (
        rename_and_shuffle_table(expected, rng)
        if rng.random() > 0.1
        else [dict(row) for row in expected]
    )
    for _ in range(rng.choice([0, 1, 1, 2, 4])):
        row_a = rng.choice(actual)
        row_b = rng.choice(actual)
        column = rng.choice(sorted(row_a.keys() & row_b.keys()) or [None])
        if column and rng.random() < 0.5:
            row_a[column], row_b[column] = row_b[column], row_a[column]
        elif column:
            row_a[column] = rng.choice(values)
    return json.dumps(expected), json.dumps(actual)


def test_example_cases_match_at_expected_stage(spark):
    actual = [
        (*case[:2], stage) for case, stage in zip(CASES, get_match_stages(spark, CASES))
    ]
    assert actual == CASES
    assert [(*case[:2], match_stage(*case[:2])) for case in CASES] == CASES


@pytest.mark.parametrize("up_to", MATCH_STAGES)
def test_matching_agrees_with_brute_force_on_random_results(spark, up_to):
    rng = random.Random(11)
    pairs = [generate_random_table_pair(rng) for _ in range(6000)]
    expected = [match_stage(*pair) for pair in pairs]
    assert min(Counter(expected)[stage] for stage in (*MATCH_STAGES, None)) > 100
    allowed_stages = MATCH_STAGES[: MATCH_STAGES.index(up_to) + 1]
    assert get_match_stages(spark, pairs, up_to=up_to) == [
        s if s in allowed_stages else None for s in expected
    ]


def test_tolerance_is_configurable(spark):
    pairs = [('[{"a": 100}]', '[{"a": 104}]'), ('[{"a": 100}]', '[{"a": 106}]')]
    assert get_match_stages(spark, pairs, tolerance=Tolerance(relative=0.05)) == [
        "approximate",
        None,
    ]


def test_ambiguous_columns_avoid_exhaustive_permutation_search(spark):
    def build_cycle_table(*lengths):
        """Build the incidence matrix of disjoint cycles, one row per edge. All columns hold the same values."""
        edges, offset = [], 0
        for length in lengths:
            edges += [(offset + n, offset + (n + 1) % length) for n in range(length)]
            offset += length
        return [{f"k{n:02}": int(n in edge) for n in range(offset)} for edge in edges]

    rng = random.Random(3)
    zero_padded = [
        {f"k{n}": 0 for n in range(40)} | {"a": a, "b": b} for a, b in ((1, 3), (2, 4))
    ]
    swapped = [zero_padded[0] | {"b": 4}, zero_padded[1] | {"b": 3}]
    tables = [
        (build_cycle_table(24), build_cycle_table(24)),
        (build_cycle_table(24), build_cycle_table(12, 12)),
        (zero_padded, swapped),
    ]
    pairs = [
        tuple(json.dumps(rename_and_shuffle_table(table, rng)) for table in pair)
        for pair in tables
    ]
    assert get_match_stages(spark, pairs) == ["column_tolerant", None, None]


def test_large_result_with_string_key_is_matched_by_sorting(spark):
    table = [
        {"city": f"city {n}", "gmv": n * 1.5, "orders": n % 97} for n in range(40_000)
    ]
    perturbed = [row | {"gmv": row["gmv"] * 1.00005} for row in reversed(table)]
    first, *middle, last = perturbed
    swapped = [first | {"city": last["city"]}, *middle, last | {"city": first["city"]}]
    pairs = [(json.dumps(table), json.dumps(result)) for result in (perturbed, swapped)]
    assert get_match_stages(spark, pairs) == ["approximate", None]


def test_detects_single_mismatched_row_in_large_result(spark):
    rng = random.Random(5)
    table = [{"a": 1000 + n * 0.01, "b": n * 7 % 3000} for n in range(3000)]
    jittered = [
        {"a": row["a"] + rng.uniform(-0.05, 0.05), "b": row["b"]} for row in table
    ]
    corrupted = [*jittered[:-1], jittered[-1] | {"b": -1}]
    pairs = [
        (json.dumps(table), json.dumps(rename_and_shuffle_table(t, rng)))
        for t in (jittered, corrupted)
    ]
    assert get_match_stages(spark, pairs) == ["approximate", None]
