import pytest
from pyspark.sql.functions import lit

from tablewright.llm.decontamination import ContaminationDetector
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.personal_data import find_personal_data
from tablewright.llm.quality import fit_quality
from tablewright.llm.queries import standard_mix
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.toxicity import fit_toxicity

OPERATORS = {
    "decontamination": lambda docs: ContaminationDetector(
        docs.selectExpr("doc_id AS item_id", "text")
    ).mark_contaminated(docs),
    "mixing": standard_mix,
    "quality": lambda docs: fit_quality(docs).score(docs),
    "licenses": scan_licenses,
    "toxicity": lambda docs: fit_toxicity(docs).score(docs),
    "repeats": lambda docs: remove_repeats(docs, 4),
    "personal data": find_personal_data,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_columns_overwrite_input_columns_with_same_name(frame, name):
    rows = [(1, "under the MIT license, the end", "a", 1), (2, None, None, 0)]
    docs = frame("doc_id long, text string, source string, label int", *rows)
    expected_df = OPERATORS[name](docs)
    conflicting_columns = {
        column: lit("taken") for column in expected_df.columns[len(docs.columns) :]
    }
    actual_df = OPERATORS[name](docs.withColumns(conflicting_columns))
    assert actual_df.columns == expected_df.columns and sorted(
        actual_df.collect()
    ) == sorted(expected_df.collect())
