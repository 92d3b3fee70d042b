"""One record per case of the clinical export, against a plain loop over its rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from rnalake import schemas
from rnalake.operators import annotations as ann
from rnalake.plans.annotations import case_records
from rnalake.sources import raw


def value(column, text):
    text = None if text is None else text.strip(" ")
    if text is None or text.lower() in ("", "'--", "not reported"):
        return None
    if column in schemas.CLINICAL_NUMBERS:
        whole = int(text) if re.fullmatch("-?[0-9]+", text) else None
        return whole if whole is not None and -2**31 <= whole < 2**31 else None
    return text


def plain_records(rows):
    cases = defaultdict(lambda: (defaultdict(set), set()))
    for row in rows:
        values, treatments = cases[row["case_id0"]]
        for column in schemas.CLINICAL_EXPORT_COLUMNS:
            if (found := value(column, row[column])) is not None:
                values[column].add(found)
        pair = tuple(value(c, row[c]) for c in schemas.TREATMENT_COLUMNS)
        if pair != (None, None):
            treatments.add(pair)
    return {case: ({c: next(iter(v)) for c, v in values.items() if len(v) == 1}, {c for c, v in values.items() if len(v) > 1},
                   sorted(treatments, key=lambda p: [(x is not None, x or "") for x in p])) for case, (values, treatments) in cases.items()}


def check(records, rows):
    expected, got = plain_records(rows), records.collect()
    assert len(got) == len(expected)
    left_out = ("case_id0", "case_id40", *schemas.TREATMENT_COLUMNS)
    names = [c for c in schemas.CLINICAL_EXPORT_COLUMNS if c not in left_out]
    assert records.columns == ["case_id0", *names, "treatments", "conflicts"]
    for r in got:
        values, conflicts, treatments = expected[r.case_id0]
        assert {c: r[c] for c in names if r[c] is not None} == {c: v for c, v in values.items() if c in names}
        assert r.conflicts == [c for c in names if c in conflicts]
        assert [tuple(t) for t in r.treatments] == treatments


def test_odd_values(spark):
    """The values are made up for the test."""
    changes = [("a", " 61 ", "Male", "drug", "yes"), ("a", "061", " Male", "drug", "yes"), ("a", "'--", "NOT Reported", None, "no"),
               ("a", "x", "", "'--", None), ("b", "3000000000", "male", "drug", None), ("b", "-5", "Male", "arm", "yes"), (None, "1", None, None, None)]
    rows = []
    for case, age, gender, kind, therapy in changes:
        rows.append(dict.fromkeys(schemas.CLINICAL_EXPORT_COLUMNS) | {
            "case_id0": case, "age_at_index": age, "gender": gender, "treatment_type": kind, "treatment_or_therapy": therapy})
    ddl = ", ".join(f"{c} string" for c in schemas.CLINICAL_EXPORT_COLUMNS)
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], ddl)
    check(ann.case_records(frame), rows)
    assert ann.case_records(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    check(case_records(spark, source), raw.read_clinical(raw.load(spark, source, "clinical")).collect())
