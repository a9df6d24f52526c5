"""Tests for CSV reading: input splits, column matching by name, and ragged records. All files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tablewright.cli import main
from tablewright.functions.names import safe_name
from tablewright.plans.cleaner import clean_csv
from tablewright.plans.complaints.encoded import LOADED_TABLE, Delivery, load_deliveries
from tablewright.plans.complaints.ragged import load_ragged_csv
from tablewright.plans.survey import sleep
from tablewright.sources import file_ranges
from tablewright.sources.csv_files import read_csv_text, read_csv_typed, write_csv
from tablewright.sources.csv_records import UnreadableCsvError, read_csv_records
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.tables import Warehouse
from tablewright.streaming import complaints
from tablewright.workspace import settings, stash
from tests.support import assert_same_rows, values


@pytest.fixture
def folder(tmp_path):
    def write_files(**files):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
        return str(tmp_path / "in")

    return write_files


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("split_bytes", [300, 10**6])
def test_file_with_quoted_newlines_is_read_in_splits(
    spark, folder, ending, split_bytes
):
    rng = random.Random(3)

    def generate_field():
        size = rng.choice([1, 3, 9, 9, 9, 700]) if rng.random() < 0.03 else 4
        text = "".join(rng.choices('"\\,\n\n\r aé😀', k=size))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"', '5" disk', " plain ", "", '""']
        )

    records = [
        ",".join(generate_field() for _ in range(3)) + ending * (n % 9 == 0)
        for n in range(300)
    ]
    text = ending.join(["", 'a,"b\nb",c', *records])
    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        df = stash(read_csv_text(spark, folder(one=text), markers=(), first_line=1))
    assert df.columns == ["line_no", *header] and (len(df.inputFiles()) > 10) == (
        split_bytes == 300
    )
    assert_same_rows(
        df.fillna(""),
        [(line_no, *record) for line_no, record in enumerate(expected, 1)],
    )


def test_each_task_receives_only_its_own_split(spark, folder, monkeypatch):
    readers, dumps = [], file_ranges.cloudpickle.dumps

    def capture_readers(value, *args):
        if hasattr(value, "bytes_per_task"):
            readers.append(value)
        return dumps(value, *args)

    monkeypatch.setattr(file_ranges.cloudpickle, "dumps", capture_readers)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for num_records in (1, 2_000):
            read_csv_text(spark, folder(a="x,y\n" + '1,"a\nb"\n' * num_records))
    small_file_reader, large_file_reader = readers
    tasks = [partition.value for partition in large_file_reader.partitions()]
    assert len(tasks) > 30 and {len(ranges) for ranges in tasks} == {1}
    assert [split.end for (split,) in tasks] == [
        split.start for (split,) in tasks[1:]
    ] + [None]
    assert len(dumps(large_file_reader)) == pytest.approx(
        len(dumps(small_file_reader)), abs=20
    )


@pytest.mark.parametrize(
    "encoding", ["utf-8-sig", "latin-1", "shift_jis", "utf-16", "gzip"]
)
def test_encodings_and_mixed_line_endings_load_losslessly(spark, tmp_path, encoding):
    word = {"latin-1": "José\x85", "shift_jis": "表ソ"}.get(encoding, "\ufeffé😀")
    text = f'"a",{word}b\r' + f'{word},"1\r2\r\n"\r\n\r,\0\n{word}\r' * 40
    data = gzip.compress(text.encode()) if encoding == "gzip" else text.encode(encoding)
    (tmp_path / ("a.csv.gz" if encoding == "gzip" else "a.csv")).write_bytes(data)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "201"}):
        df = read_csv_text(
            spark, str(tmp_path), encoding=encoding.replace("gzip", "utf-8")
        )
    assert (
        df.columns == ["a", f"{word}b"]
        and df.collect() == [(word, "1\r2\r\n"), (None, "\0"), (word, None)] * 40
    )


def test_wrong_encoding_fails_load_or_quarantines_entire_delivery(
    spark, tmp_path, capsys
):
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "1.csv").write_bytes(b"Company\nfine\n")
    (tmp_path / "bad" / "2.csv").write_bytes("Company\nJosé\n".encode("latin-1"))
    (tmp_path / "good.csv").write_bytes("Zip Code,Company\r\nNA, é \r\n".encode())
    good_file = f"{tmp_path}/good.csv"
    bad_dir = f"{tmp_path}/bad"
    warehouse = Warehouse(spark, "sent", f"{tmp_path}/out")
    assert (
        main(
            [
                "load-deliveries",
                good_file,
                warehouse.folder,
                "--schema",
                "sent",
                "--also",
                bad_dir,
                "latin-1",
            ]
        )
        == 0
    )
    assert main(["load-deliveries", bad_dir, warehouse.folder, "--schema", "sent"]) == 1
    assert (
        "2.csv is not utf-8: invalid continuation byte 0xe9 at byte 11"
        in capsys.readouterr().err
    )
    assert sorted(values(warehouse.table(LOADED_TABLE), "company")) == [
        " é ",
        "José",
        "fine",
    ]

    result = load_deliveries(
        [Delivery(bad_dir), Delivery(good_file)], warehouse, set_aside=True
    )
    assert_same_rows(
        result.outcomes(),
        [(0, 0, "rejected", None, None), (1, 1, "loaded", None, " é ")],
    )
    assert values(result.rejected, "file") == [f"file:{bad_dir}/2.csv"]
    with pytest.raises(FileNotFoundError):
        load_deliveries(
            [Delivery(good_file), Delivery(f"{bad_dir}/3.csv")],
            warehouse,
            set_aside=True,
        )
    with pytest.raises(UnreadableCsvError):
        clean_csv(spark, bad_dir, str(tmp_path / "clean"))


def test_doubled_quotes_do_not_mask_delimiters(spark, folder):
    text = 'a,b,c\n"","""",""\n""",""",x"",""y\n"""""",",",""\n'
    df = read_csv_text(spark, folder(a=text), markers=())
    assert_same_rows(df, [("", '"', ""), ('","', 'x""', "y"), ('""', ",", "")])


def test_columns_are_matched_by_name_and_short_records_padded(spark, folder):
    folder(c="", d="via\n")
    path = folder(
        a='Product Name,Via\nLoan,Web\nCard\n"",\n',
        b="VIA,extra,product-name\nFax,1,Debt\n",
    )
    df = read_csv_text(spark, path, markers=(), rename=safe_name)
    assert df.columns == ["product_name", "via", "extra"]
    assert_same_rows(
        df,
        [
            ("Loan", "Web", None),
            ("Card", None, None),
            ("", None, None),
            ("Debt", "Fax", "1"),
        ],
    )


def test_extra_fields_and_unterminated_quotes_raise(spark, folder):
    with pytest.raises(PySparkException, match=r"Too many fields in .*a\.csv: 1,2,3"):
        read_csv_text(spark, folder(a="x,y\n1,2,3\n")).collect()
    with pytest.raises(ValueError, match=r"a\.csv ends within a quoted value"):
        read_csv_records(spark, folder(a='x,y\n1,"2\n3,4\n'))


@pytest.mark.parametrize("first", ["a\rb", "a\r\nb"])
def test_headerless_file_round_trips_carriage_return_in_first_field(
    spark, frame, tmp_path, first
):
    df = frame("text string, id int", (first, 1), ("c\nd", 2), ("e", 3))
    write_csv(df.coalesce(1), str(tmp_path / "out"), header=False)
    assert_same_rows(
        read_csv_typed(spark, str(tmp_path / "out"), df.schema, header=False),
        df.collect(),
    )


def test_ragged_load_reports_outcome_of_every_record(spark, folder, tmp_path):
    path = folder(a="A,B\n1,NA\n2\n3,4,,6\n", b="b,a\n7,8\n")
    result = load_ragged_csv(
        path, Warehouse(spark, "ragged", str(tmp_path / "warehouse"))
    )
    assert result.counts == {"complete": 2, "padded": 1, "rejected": 1}
    expected = [
        (1, "complete", 2, "1", None),
        (2, "padded", 1, "2", None),
        (4, "complete", 2, "8", "7"),
    ]
    assert_same_rows(result.loaded, expected)
    assert_same_rows(
        result.set_aside, [(3, f"file:{path}/a.csv", ["3", "4", None, "6"])]
    )
    assert (3, "rejected", 4, None, None) in result.outcomes().collect()


def test_stream_matches_columns_by_name_and_fails_on_schema_mismatch(
    spark, folder, tmp_path
):
    path = folder(
        a="Product Name,Submitted Via\nLoan,Web\nCard\n",
        b="SUBMITTED-VIA,PRODUCT-NAME\nWeb,Loan\n",
    )
    source = LandingZone(path, "product_name string, submitted_via string", "csv")
    output = str(tmp_path / "out")
    complaints.count_complaints(spark, source, output).awaitTermination()
    assert_same_rows(
        complaints.get_counts_table(spark, output).read(), [("Loan", "Web", 2)]
    )
    folder(c="product_name,company\nLoan,Acme\n")
    with pytest.raises(StreamingQueryException, match="c.csv has the columns"):
        complaints.count_complaints(spark, source, output).awaitTermination()


def test_deduplication_treats_null_like_keys_as_distinct(spark, folder, tmp_path):
    path = folder(a='id,x\nNA,a\nN/A,a\nnull,a\n"",a\n,a\nNA,a\n')
    cleaned_df = clean_csv(spark, path, str(tmp_path / "out"), keys=["id"]).rows
    assert values(cleaned_df.orderBy("line_no"), "id") == [
        "NA",
        "N/A",
        "null",
        "",
        None,
    ]


def test_cohort_accepts_non_numeric_respondent_ids(spark, folder, tmp_path):
    records = "".join(
        f"2009,{respondent_id},f,30,7,1\n"
        for respondent_id in ("x1", "x2", "7", "007", "x1")
    )
    path = folder(a="SurveyYr,ID,Gender,Age,SleepHrsNight,DaysMentHlthBad\n" + records)
    assert sorted(
        values(sleep.write_cohort(spark, path, str(tmp_path / "out")), "id")
    ) == ["7", "x1", "x2"]
