"""A small hand-made cohort with every awkward case of the load (values made up for the tests).

Files, in file order of their lines:

A  g1 0, g2 10, g3 20        sample deviation: z = -1, 0, 1
B  g3 2, g2 4, g1 6          lines out of gene order
C  g1 5, g2 5, g3 5          zero deviation: z all NULL
D  g1 7                      one line, a ragged profile
E  g1 1, g2 bad, g3 3        a bad count keeps its slot as NULL

Every file ends with summary lines; a ``.partial`` file and a stray text file
sit in the tree too.  Clinical rows (case, project, category): (c1, P1, x)
twice, (c2, P1, x), (c2, P1, y), (c3, P2, x), (c4, P2, x).
"""

from __future__ import annotations

from rnalake import schemas

ROOT = "/landing/expression"

COUNT_FILES = {
    "A": [("g1", "0"), ("g2", "10"), ("g3", "20")],
    "B": [("g3", "2"), ("g2", "4"), ("g1", "6")],
    "C": [("g1", "5"), ("g2", "5"), ("g3", "5")],
    "D": [("g1", "7")],
    "E": [("g1", "1"), ("g2", "bad"), ("g3", "3")],
}

SUMMARY = [("__no_feature", "99"), ("__ambiguous", "3")]


def count_lines_rows():
    rows = []
    for fid, lines in COUNT_FILES.items():
        path = f"{ROOT}/{fid}/{fid}.htseq.counts.gz"
        for i, (g, c) in enumerate(lines + SUMMARY, start=1):
            rows.append((path, i, g, c))
    rows.append((f"{ROOT}/A/A.htseq.counts.gz.partial", 1, "g1", "1"))
    rows.append((f"{ROOT}/B/annotations.txt", 1, "id", "notes"))
    return rows


def count_lines(spark):
    return spark.createDataFrame(count_lines_rows(), schemas.COUNT_LINE_DDL)


def clinical(spark):
    base = {c: None for c in schemas.CLINICAL_EXPORT_COLUMNS}
    rows = []
    for case, project, category, treatment in [
        ("c1", "P1", "x", "t1"), ("c1", "P1", "x", "t2"), ("c2", "P1", "x", "t1"),
        ("c2", "P1", "y", "t1"), ("c3", "P2", "x", "t1"), ("c4", "P2", "x", "t1"),
    ]:
        r = dict(base, case_id0=case, case_id40=case, project_id=project, category=category,
                 treatment_type=treatment)
        rows.append(tuple(r[c] for c in schemas.CLINICAL_EXPORT_COLUMNS))
    ddl = ", ".join(f"{c} string" for c in schemas.CLINICAL_EXPORT_COLUMNS)
    return spark.createDataFrame(rows, ddl)


def metadata(spark):
    def ent(case):
        return (case, "e", "s", "aliquot")
    rows = [
        ("A", "A.gz", None, 1, "TXT", None, [ent("c1"), ent("c1")], None),
        ("B", "B.gz", None, 1, "TXT", None, [ent("c2")], None),
        ("C", "C.gz", None, 1, "TXT", None, [ent("c3")], None),
        ("D", "D.gz", None, 1, "TXT", None, [], None),
        ("E", "E.gz", None, 1, "TXT", None, [ent("c9")], None),
    ]
    return spark.createDataFrame(rows, schemas.METADATA_SCHEMA)


def sample_sheet(spark):
    rows = [("A", "P1", "s-A", "Primary Tumor", "x-A"), ("B", "P1", "s-B", "Primary Tumor", "x-B"),
            ("C", "P1", "s-C", "Primary Tumor", "x-C"), ("D", "P2", "s-D", "Primary Tumor", "x-D"),
            ("E", "P2", "s-E", "Primary Tumor", "x-E")]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.SAMPLE_SHEET_COLUMNS))
