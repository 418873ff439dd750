import bz2
import csv
import gzip
import json

import pytest

from marketlens.models.marts import open_marts
from marketlens.plans.evaluate import evaluate_agent_runs
from marketlens.session import create_literal_df
from marketlens.sources import csv_exports, question_sets
from marketlens.sources.agent_records import load_agent_runs
from marketlens.sources.json_records import read_record_texts
from marketlens.sources.schemas import MARKETPLACE_SCHEMAS, SCHEMAS
from marketlens.sources.storage import read_table
from marketlens.sources.tables import read_source
from tests.builders import parse_timestamp, product, translations
from tests.support import assert_same_records, collect_records, rows

# Synthetic strings that CSV and JSON readers tend to corrupt.
EDGE_CASE_TEXTS = [
    "a,b",
    'said "hi"',
    '"',
    '""',
    '","',
    "ends in a backslash\\",
    '\\"',
    "two\nlines",
    "\n",
    "\n\nblank lines\n\n",
    "windows\r\nlines",
    "lone\rreturn",
    "  padded  ",
    " ",
    "\ttab",
    "#not a comment",
    "null",
    "007",
    "1e5",
    "ação 🙂 \u2028",
    "\ufeffmarked",
    "nul\x00inside",
    "x" * 50_000,
]


def without_returns(text):
    return text.replace("\r", "")


def write_exports(spark, folder, **lines_by_table):
    for name, schema in MARKETPLACE_SCHEMAS.items():
        header = ",".join(create_literal_df(spark, [], schema).columns)
        (folder / f"{name}.csv").write_text(
            "\n".join([header, *lines_by_table.get(name, [])])
        )
    return str(folder)


def test_csv_round_trip_preserves_text(spark, target):
    schema = "text string, number int"
    texts_df = create_literal_df(
        spark, [(text, n) for n, text in enumerate(EDGE_CASE_TEXTS)], schema
    )
    csv_exports.write_csv(texts_df, target)
    actual = rows(csv_exports.read_csv(spark, target, schema), "number", "text")
    assert [without_returns(text) for _, text in actual] == list(
        map(without_returns, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_parses_stdlib_writer_output(spark, tmp_path, line_end):
    with open(tmp_path / "texts.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv_rows = [("number", "text"), *enumerate(EDGE_CASE_TEXTS)]
        csv.writer(file, lineterminator=line_end).writerows(csv_rows)
    actual = rows(csv_exports.read_csv(spark, file.name, "number int, text string"))
    assert [without_returns(text) for _, text in actual] == list(
        map(without_returns, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_csv_parses_spreadsheet_export(spark, tmp_path, line_breaks):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "id,seen\r\n007,2017-10-15 00:30:00\r\n1e5,2018-02-03".encode("utf-8-sig")
    )
    actual_df = csv_exports.read_csv(
        spark, str(path), "id string, seen timestamp_ntz", line_breaks
    )
    assert rows(actual_df) == [
        ("007", parse_timestamp("2017-10-15 00:30")),
        ("1e5", parse_timestamp("2018-02-03")),
    ]


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,many\n", "a,b\n1,2,3\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_exports.read_csv(spark, str(tmp_path / "bad.csv"), "a int, b int").collect()


def test_load_source_files_is_idempotent(spark, messy, tmp_path, target):
    source_tables = {
        name: read_source(spark, messy, name) for name in MARKETPLACE_SCHEMAS
    }
    for name, source_df in source_tables.items():
        csv_exports.write_csv(source_df, f"{tmp_path}/{name}.csv")
    csv_exports.load_source_files(spark, str(tmp_path), target)
    profile_df = csv_exports.load_source_files(spark, str(tmp_path), target)
    assert rows(profile_df) == rows(csv_exports.column_profile(spark, source_tables))
    for name, source_df in source_tables.items():
        loaded_df = read_source(spark, target, name)
        assert rows(loaded_df.replace("", None)) == rows(source_df.replace("", None))


def test_export_is_splittable_unless_it_has_quoted_line_breaks(
    spark, tmp_path, target, settings
):
    for name, schema in MARKETPLACE_SCHEMAS.items():
        header = ",".join(create_literal_df(spark, [], schema).columns)
        lines_by_table = {
            "raw_order_items": [f'"o,{n}",1,"6"" nail",s,,1.50,0' for n in range(400)],
            "raw_sellers": [f's{n},1,6" town,"two\nlines"' for n in range(400)],
        }
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([header, *lines_by_table.get(name, [])])
        )
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    csv_exports.load_source_files(spark, str(tmp_path), target)
    items_df, sellers_df = (
        read_source(spark, target, f"raw_{n}") for n in ("order_items", "sellers")
    )
    assert len(items_df.inputFiles()) > 5
    assert rows(items_df, "product_id") == [('6" nail',)] * 400
    assert rows(sellers_df, "seller_state") == [("two\nlines",)] * 400


def test_only_free_text_export_is_prescanned_for_line_breaks(
    spark, tmp_path, target, monkeypatch
):
    texts = [
        "",
        *(text for text in EDGE_CASE_TEXTS if "\n" not in text and "\r" not in text),
    ]
    fields = {'"' + text.replace('"', '""') + '"': text or None for text in texts}
    fields |= {
        text: text or None for text in texts if '"' not in text and "," not in text
    }
    seller_lines = [f"{field},{index},,{field}" for index, field in enumerate(fields)]
    source = write_exports(
        spark, tmp_path, raw_sellers=["", *seller_lines, *seller_lines, "  "]
    )

    scanned_paths = []
    monkeypatch.setattr(
        csv_exports,
        "has_quoted_line_breaks",
        lambda _, path: scanned_paths.append(path),
    )
    csv_exports.load_source_files(spark, source, target)
    assert scanned_paths == [f"{source}/raw_order_reviews.csv"]
    loaded_df = read_source(spark, target, "raw_sellers")
    expected = [(index, text, text) for index, text in enumerate(fields.values())]
    assert rows(
        loaded_df, "seller_zip_code_prefix", "seller_id", "seller_state"
    ) == sorted(expected * 2)


def test_preserves_multiline_fields_whose_lines_resemble_rows(
    spark, tmp_path, target, settings
):
    # Synthetic multiline values chosen so each CSV line has as many delimiters as a full row.
    payment_type = "card,1,2\no2,1,boleto"
    state = "SP\ns2,2,city,RJ"
    payment_lines = [*["o0,1,voucher,1,5"] * 400, f'o1,1,"{payment_type}",1,5']
    seller_lines = [f's1,1,town,"{state}"']
    source = write_exports(
        spark, tmp_path, raw_order_payments=payment_lines, raw_sellers=seller_lines
    )
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    csv_exports.load_source_files(spark, source, target)
    payment_types = rows(
        read_source(spark, target, "raw_order_payments"), "payment_type"
    )
    assert payment_types == [(payment_type,), *[("voucher",)] * 400]
    assert rows(read_source(spark, target, "raw_sellers"), "seller_state") == [(state,)]


def test_loads_quoted_headers_and_unicode_noncharacters(spark, tmp_path, target):
    source = write_exports(spark, tmp_path, raw_sellers=["s1,1,town,S￿P"])
    name = "category_departments"
    (tmp_path / "part1").write_text(
        "product_category_name_english,product_department\nlonger,x"
    )
    (tmp_path / "part2").write_text(
        '"product_category_name_english",product_department\nb,y'
    )
    csv_exports.load_source_files(spark, source, target, {name: "part*"})
    assert rows(read_source(spark, target, name)) == [("b", "y"), ("longer", "x")]
    assert rows(read_source(spark, target, "raw_sellers"), "seller_state") == [("S￿P",)]


# Synthetic malformed rows: a non-numeric value, a missing column, and an unterminated quote.
@pytest.mark.parametrize(
    "line", ["o2,1,boleto,many,5", "o2,1,boleto,1", 'o2,1,boleto,1,"5']
)
def test_malformed_row_fails_load_and_preserves_existing_data(
    spark, tmp_path, target, line
):
    source = write_exports(spark, tmp_path, raw_order_payments=["o1,1,boleto,1,5"])
    csv_exports.load_source_files(spark, source, target)
    write_exports(spark, tmp_path, raw_order_payments=[line, "o3,1,boleto,1,5"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_exports.load_source_files(spark, source, target)
    assert rows(read_source(spark, target, "raw_order_payments"), "order_id") == [
        ("o1",)
    ]


def test_supports_custom_file_patterns_and_default_departments(
    spark, source_with, tmp_path, target
):
    source = source_with(
        raw_products=[product("p1", "perfumes"), product("p2", "flores")],
        category_translation=translations(perfumes="perfumery", flores="flowers"),
    )
    file_patterns = {
        name: f"{name}_2018*"
        for name in MARKETPLACE_SCHEMAS
        if "departments" not in name
    }
    for name in file_patterns:
        csv_exports.write_csv(
            read_source(spark, source, name), f"{tmp_path}/{name}_2018_09"
        )
    csv_exports.load_source_files(spark, str(tmp_path), target, file_patterns)
    products_df = open_marts(spark, target).table("dim_products")
    assert rows(products_df, "product_department") == [("Health & Beauty",), ("Other",)]
    assert read_source(spark, target, "category_departments").count() == 55


def test_profile_counts_code_points_and_covers_empty_tables(spark):
    values = [("é🙂", 1), ("a\r\nb", 1), ("a\nb", None), ("", 2), ("\r", 2), (None, 2)]
    tables = {
        "full": create_literal_df(spark, values, "text string, number int"),
        "none": create_literal_df(spark, [], "text string"),
    }
    assert rows(csv_exports.column_profile(spark, tables)) == [
        ("full", "number", 6, 5, 2, None),
        ("full", "text", 6, 3, 2, 8),
        ("none", "text", 0, 0, 0, 0),
    ]


def test_loads_handwritten_question_set(spark, tmp_path, target):
    (tmp_path / "questions.csv").write_text(
        "id,question,expected_sql,Category,Difficulty,Business Rule Tested\n"
        '7,"GMV, ""net""?",,Aggregation,Easy,\n'
        "007,Regions?,,Ratio,,\n"
        "a b+c,Broken?,,out of scope,,\n"
        "9,Forecast?,,Out of Scope,Easy,Decline"
    )
    expected_dir = tmp_path / "expected"
    expected_dir.mkdir()
    (expected_dir / "7.json").write_text('[\n  {"gmv": 1.5}\n]\n', encoding="utf-8-sig")
    (expected_dir / "007.json").write_text("[]")
    (expected_dir / "a b+c.json").write_text("to do")
    (expected_dir / "README.md").write_text("[]")
    loaded_df = question_sets.load_golden_questions(
        spark, str(tmp_path / "questions.csv"), str(expected_dir), target
    )
    columns = (
        "question_id",
        "question",
        "is_out_of_scope",
        "expected_result",
        "expected_rows",
    )
    assert rows(loaded_df, *columns) == [
        ("007", "Regions?", False, "[]", 0),
        ("7", 'GMV, "net"?', False, '[\n  {"gmv": 1.5}\n]', 1),
        ("9", "Forecast?", True, None, None),
        ("a b+c", "Broken?", False, "to do", None),
    ]


def test_duplicate_expected_results_raise_error(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for path in ("7.json", "old/7.json"):
        (tmp_path / path).write_text("[]")
    with pytest.raises(Exception, match="more than one expected result for question 7"):
        question_sets.read_expected_results(spark, str(tmp_path)).collect()


def test_question_set_round_trip(spark, tmp_path, target):
    ids = [
        "1",
        "01",
        "1.0",
        "a/b",
        "50%",
        "x=y",
        "a+b c",
        "ç",
        "_hidden",
        ".dot",
        "q:*?",
        "a.json",
    ]
    questions_df = create_literal_df(
        spark,
        [
            (id_, f" {id_},\n?", None, None, "Easy", None, json.dumps([{"id": id_}]))
            for id_ in ids
        ],
        SCHEMAS["golden_questions"],
    )
    paths = (str(tmp_path / "questions.csv"), str(tmp_path / "expected"))
    question_sets.write_question_set(questions_df, *paths)
    question_sets.load_golden_questions(spark, *paths, target)
    assert rows(read_source(spark, target, "golden_questions")) == rows(questions_df)


def make_agent_record(question_id="q1", **fields):
    """Build a synthetic agent record."""
    return {"run_id": 1, "question_id": question_id, **fields}


def spread_or_not(fields):
    return json.dumps(fields, indent=len(fields["tool_calls"]) % 3 or None)


def test_loaded_runs_are_independent_of_file_layout(spark, tmp_path):
    records = [
        make_agent_record(
            str(n),
            agent_response=text,
            agent_result=[{"b": text, "a": n}],
            tool_calls=[{}] * n,
        )
        for n, text in enumerate(["", "}\n{", *EDGE_CASE_TEXTS])
    ]
    jsonl = "\n".join(json.dumps(r, ensure_ascii=False) for r in records + records[:3])
    layouts = {
        "lines": {"all.jsonl": jsonl.encode()},
        "zipped": {"day/all.jsonl.gz": gzip.compress(jsonl.encode())},
        "lines_as_json": {
            "all.json": jsonl.replace("\n", "\r\n\r\n").encode("utf-8-sig")
        },
        "upper_case": {"b.JSON": jsonl.encode()},
        "no_extension": {"part-00000": jsonl.encode(), "_SUCCESS": b"no record"},
        "bzip2": {"g.json.bz2": bz2.compress(jsonl.encode())},
        "indented": {"all.json": jsonl.replace("\n", "\n ").encode()},
        "mixed": {"all.txt": "\n".join(map(spread_or_not, records)).encode()},
        "one_each": {
            f"{n}.json": json.dumps(r, indent=n % 3).encode()
            for n, r in enumerate(records)
        },
    }
    expected = [
        {**r, "result_rows": 1, "tool_calls": len(r["tool_calls"])} for r in records
    ]
    for layout, files in layouts.items():
        for name, content in files.items():
            (tmp_path / layout / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / layout / name).write_bytes(content)
        loaded_df = load_agent_runs(
            spark, str(tmp_path / layout), str(tmp_path / "target")
        )
        actual = [
            {
                **r,
                "agent_result": json.loads(r["agent_result"]),
                "tool_calls": len(r["tool_calls"]),
            }
            for r in collect_records(loaded_df.select(*expected[0]))
        ]
        assert_same_records(actual, expected)
        assert read_table(
            spark, str(tmp_path / "target" / "rejected_agent_records")
        ).isEmpty()


@pytest.mark.parametrize("indent", [None, 2])
def test_truncated_record_does_not_affect_valid_records(
    spark, tmp_path, target, settings, indent
):
    # Synthetic record, deliberately truncated.
    truncated = '{"run_id": 1, "question_id": "cut",'
    valid = [
        json.dumps(make_agent_record(f"q{n:03}"), indent=indent) for n in range(200)
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a.json").write_text(
        "\n".join([valid[0], truncated, *valid[1:]])
    )
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert load_agent_runs(spark, str(tmp_path / "records"), target).count() == 200
    assert rows(read_table(spark, f"{target}/rejected_agent_records"), "text") == [
        (truncated,)
    ]
    if indent is None:
        texts_df = read_record_texts(spark, str(tmp_path / "records"))
        assert len(set(rows(texts_df.selectExpr("spark_partition_id()")))) > 5


def test_loads_record_with_nested_tool_input_and_default_run_id(
    spark, tmp_path, target
):
    (tmp_path / "records").mkdir()
    # Synthetic agent record.
    (tmp_path / "records" / "one.json").write_text("""{
          "question_id": 12,
          "timestamp": "2026-04-04T11:30:00.25-03:00",
          "agent_result": [{"total": 0.12345678901234567890123, "id": 9007199254740993}],
          "tool_calls": [
            {"tool": "lookup", "input": {"name":"gmv"}, "output": "ok"}
          ]
        }""")
    [record] = collect_records(
        load_agent_runs(spark, str(tmp_path / "records"), target, run_id=5)
    )
    assert (record["run_id"], record["question_id"]) == (5, "12")
    assert record["recorded_at"] == parse_timestamp("2026-04-04 14:30:00.25")
    assert "0.12345678901234567890123" in record["agent_result"]
    assert "9007199254740993" in record["agent_result"]
    assert record["tool_calls"] == [
        {"tool": "lookup", "tool_input": '{"name":"gmv"}', "tool_output": "ok"}
    ]


def test_missing_run_id_is_inferred_from_partition_directory(spark, tmp_path, target):
    for folder, record_run_id in (
        ("run_id=7", None),
        ("run_id=8", 80),
        ("other", None),
    ):
        (tmp_path / "records" / folder).mkdir(parents=True)
        (tmp_path / "records" / folder / "q1.json").write_text(
            json.dumps(make_agent_record(run_id=record_run_id))
        )
    loaded_df = load_agent_runs(spark, str(tmp_path / "records"), target, run_id=1)
    assert rows(loaded_df, "run_id") == [(1,), (7,), (80,)]


def test_invalid_records_are_quarantined(spark, tmp_path, target, caplog):
    # Synthetic records, deliberately invalid.
    invalid_records = [
        '{"run_id": 1, "question_id": "cut',
        "just words",
        "[1, 2]",
        "null",
        json.dumps(make_agent_record()) + json.dumps(make_agent_record("glued")),
        json.dumps(make_agent_record(tool_calls=["lookup"])),
        json.dumps(make_agent_record(n_turns="three")),
        json.dumps(make_agent_record(None)),
        json.dumps(make_agent_record(run_id=None)),
        json.dumps(make_agent_record(timestamp="2026-02-03T13:00:45")),
        json.dumps(make_agent_record(timestamp="2026-13-03T13:00:45Z")),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a.jsonl").write_text(
        "\n".join([*invalid_records, json.dumps(make_agent_record("ok"))])
    )
    loaded_df = load_agent_runs(spark, str(tmp_path / "records"), target)
    assert rows(loaded_df, "question_id") == [("ok",)]
    rejected = collect_records(read_table(spark, f"{target}/rejected_agent_records"))
    assert sorted(r["text"] for r in rejected) == sorted(invalid_records)
    assert all(r["problem"] and r["file"].endswith("a.jsonl") for r in rejected)
    assert "11 records were set aside" in caplog.text


def test_loaded_runs_can_be_graded_without_judge_verdicts(spark, tmp_path, target):
    for folder in ("records", "expected"):
        (tmp_path / folder).mkdir()
    (tmp_path / "q.csv").write_text(
        ",".join(question_sets.QUESTION_HEADER) + "\nq1,GMV?,,,,"
    )
    (tmp_path / "expected" / "q1.json").write_text('[{"gmv": 100}]')
    (tmp_path / "records" / "q1.json").write_text(
        json.dumps(make_agent_record(agent_result=[{"x": 100.001}]))
    )
    question_sets.load_golden_questions(
        spark, f"{tmp_path}/q.csv", f"{tmp_path}/expected", target
    )
    load_agent_runs(spark, f"{tmp_path}/records", target)
    grades_df = evaluate_agent_runs(spark, target, target)
    assert rows(grades_df) == [(1, "q1", "approximate", "PASS", None)]
