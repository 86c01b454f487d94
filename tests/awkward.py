"""Small test tables in which nearly every row is an edge case.

All people, files and messages are synthetic, and the malformed records are intentional.
"""

from datetime import UTC, datetime, timedelta

from muster.sources.raw_csv import LABELLED_HEADER, UNLABELLED_HEADER

MIDNIGHT = datetime(2031, 5, 2, tzinfo=UTC)
JUST_BEFORE_MIDNIGHT = MIDNIGHT - timedelta(microseconds=1)
NEXT_DAY = MIDNIGHT + timedelta(days=1)

NBSP = "\N{NO-BREAK SPACE}"
NFC_NAME = "Ren\N{LATIN SMALL LETTER E WITH ACUTE}"
NFD_NAME = "Rene\N{COMBINING ACUTE ACCENT}"
FULLWIDTH_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
PADDED_NAME = f"{NBSP}Eck{NBSP},{NBSP}Miss{NBSP}. Lu"
LONG_NAME = "Fox, Jr, Mr. Pip" + ", and so on" * 2_000

TRAIN = [
    (1, 1, 1, "Ashby, Mrs. Ada", "female", 35.0, 1, 2, "PC 1710", 80.0, "B57 B59", "C"),
    (2, 1, 1, "Ashby, Miss. Bea", "female", 12.0, 1, 2, "PC 1710", 80.0, "B57", "C"),
    (3, 0, 1, " Ashby\t, Master. Cy", "male", None, 1, 2, "PC 1719", None, "", None),
    (4, 0, 1, "Ashby, Mr. Dov", "male", 60.0, 1, 2, "PC 1720", 0.0, "F G63", "C"),
    (5, 1, 2, "van der Loo, Mlle. Eva", "female", 18.0, 0, 0, "7", 13.5, None, "Q"),
    (6, 1, 3, "Crane, Mme. Fay", "female", 0.0, 10, 10, "A/5. 0031", 7.25, None, "s"),
    (7, 0, 3, "Crane, Ms. Gia", "Female", 15.5, 10, 9, "a/5. 0032", 7.25, None, "S"),
    (8, 0, 3, "Dole, Mr. Hal", "male", 16.0, 0, 0, None, 8.0, None, "S"),
    (9, 1, 3, "Dole, Master. Ike", " male", 4.0, 0, 0, None, 8.0, None, "S"),
    (10, 0, 3, "Dole, MR. Jon", None, -1.0, 0, 0, "OPEN", 9.0, "\N{SHIP}4", "S"),
    (11, 1, 2, "No Comma. At All", "unknown", 230.0, 0, 3, "1234 ", 26.0, "T", "S"),
    (12, 0, 2, "St. Clair,. Jr, Dr. Kit", "male", None, 0, 4, "1234A", 26.0, None, ""),
    (13, 1, 2, PADDED_NAME, "female", None, 0, 0, "", 1.0, None, "S"),
    (14, 0, 2, "Eck, . Mo", "female", 200.0, 0, 0, "", 2.0, FULLWIDTH_LETTER, "S"),
    (15, 1, 1, f"{NFC_NAME}, Mrs. Nan", "female", 41.0, 0, 1, "550", 30.0, None, "Q"),
    (16, 0, 1, f"{NFD_NAME}, Mrs. Ola", "female", 42.0, 0, 1, "550", 30.0, None, "Q"),
    (17, 0, 3, LONG_NAME, "male", 22.0, 0, 0, "9" * 500, 5.0, None, "S"),
    (18, 1, 3, "", "female", 30.0, 0, 0, "OPEN", 5.0, None, "S"),
]
TEST = [
    (101, 1, "Ashby, Miss. Quin", "female", None, 1, 2, "PC 1710", None, "K1", "W"),
    (102, 2, "van der Loo, Mr. Rex", "male", 14.0, 0, 0, "8", 13.5, None, None),
    (103, 3, "Crane, Mrs. Sue", "female", 50.0, 1, 0, "0039", 7.25, None, "A"),
    (104, 3, "Gale, the Countess. Tia", "female", None, 0, 0, None, 500.0, None, "S"),
    (105, 1, "Ashby, Mr. Uri", "male", None, 0, 0, "PC 1711", 90.0, "B2", "C"),
    (106, 3, "Dole, Master. Vic", "male", 9.0, 0, 0, "OPEN", 70.0, None, "S"),
]
HOLDOUT_LABELS = [
    (101, 1, "public", MIDNIGHT),
    (101, 1, "public", MIDNIGHT),
    (102, 0, "public", JUST_BEFORE_MIDNIGHT),
    (103, 0, "private", NEXT_DAY),
    (105, 1, "private", MIDNIGHT),
    (999, 1, "public", MIDNIGHT),
]
SUBMISSIONS = [
    (1, "a.csv", "first", 0.8, MIDNIGHT),
    (2, "a.csv", None, 0.8, MIDNIGHT),
    (3, "c.csv", "never sent", 0.9, None),
    (4, "d.csv", "damaged", 0.95, MIDNIGHT),
    (5, "e.csv", "no rows", 0.5, MIDNIGHT),
    (6, "f.csv", "no claim", None, MIDNIGHT),
]
COMPLETE_SUBMISSIONS = {1: "100110", 2: "101001", 3: "111111", 6: "010000"}
SUBMISSION_ROWS = [
    *(
        (submission_id, 101 + offset, int(prediction))
        for submission_id, predictions in COMPLETE_SUBMISSIONS.items()
        for offset, prediction in enumerate(predictions)
    ),
    *[(4, 101, 0), (4, 101, 0), (4, 102, 0), (4, 102, 1), (4, 103, 1), (4, 103, None)],
    *[(4, 104, 2), (4, None, 1), (4, None, 1), (4, 999, 1), (4, 999, 1)],
    *[(8, 106, 1), (9, 555, 0)],
]

GOOD_LINES = [
    '1,1,3,"Hart, Mr. Al ""Bo""",male,22.5,1,0,A/5 21,7.25,,S',
    '1,1,3,"Hart, Mr. Al ""Bo""",male,22.5,1,0,A/5 21,7.25,,S',
    '"2","0","1",Plain "quoted" name,NA,"N/A",0,0,NULL,NaN,null,""',
    '-3,01,3," padded, Mrs. Di ", female,-0.5,0,0,"NA ",007,"B"2,Q',
    '9223372036854775807,0,3,"' + 'long, ""name"" ' * 3_000 + '",male,,0,0,1,1,,S',
]
BAD_LINES = {
    '4,1,3,"Cut, Mr. Short': "shape",
    '4,1,3,Ivy,male,1,0,0,1,1,,"S""': "shape",
    "4,1,3,Ivy,male,1,0,0,1,1,,S,extra": "shape",
    "4,1,3,Ivy,male,1,0,0,1,1,S": "shape",
    " ": "shape",
    LABELLED_HEADER: "number",
    "9223372036854775808,1,3,Ivy,male,1,0,0,1,1,,S": "number",
    "4,1,2147483648,Ivy,male,1,0,0,1,1,,S": "number",
    "4,yes,3,Ivy,male,1,0,0,1,1,,S": "number",
    "4,1,3.0,Ivy,male,1,0,0,1,1,,S": "number",
    "4,1,3,Ivy,male,1e3,0,0,1,1,,S": "number",
    "4,1,3,Ivy,male,.5,0,0,1,1,,S": "number",
    "4,1,3,Ivy,male,1, 0,0,1,1,,S": "number",
    "+4,1,3,,male,1,0,0,1,1,,S": "number",
    "4,1,3,Ivy,male,1,0,0,1," + "9" * 400 + ",,S": "number",
    ",7,3,Ivy,male,1,0,0,1,1,,S": "missing",
    '4,1,3,"NA",male,1,0,0,1,1,,S': "missing",
    "4,2,3,Ivy,male,1,0,0,1,1,,S": "label",
    "4,,3,Ivy,male,1,0,0,1,1,,S": "label",
}
RAW_FILES = {
    "labelled.csv": (MIDNIGHT, [LABELLED_HEADER, *GOOD_LINES, "", *BAD_LINES]),
    "newer.csv": (NEXT_DAY, [UNLABELLED_HEADER, "1,2,Hart,male,,0,0,,,,"]),
    "older.csv": (
        JUST_BEFORE_MIDNIGHT,
        [UNLABELLED_HEADER, "2,2,Stale,male,9,0,0,5,5,C1,C"],
    ),
    "same_time.csv": (
        MIDNIGHT,
        [UNLABELLED_HEADER, "-3,1,A,,,0,0,,,,", "-3,2,B,,,0,0,,,,"],
    ),
    "error.csv": (MIDNIGHT, ["502: the export failed"]),
    "lone_header.csv": (MIDNIGHT, [UNLABELLED_HEADER]),
    "blank_first.csv": (MIDNIGHT, ["", LABELLED_HEADER, GOOD_LINES[0]]),
    "other.csv": (
        MIDNIGHT,
        ['id,"a,b",,big', "1,2.5,x,,9223372036854775808", "-2,3,4,NA,1"],
    ),
}
CSV_LINES = [
    *(
        (name, line_no, exported_at, line)
        for name, (exported_at, lines) in RAW_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ),
    ("headless.csv", 2, MIDNIGHT, GOOD_LINES[0]),
]

TABLES = {
    "passengers_train": TRAIN,
    "passengers_test": TEST,
    "holdout_labels": HOLDOUT_LABELS,
    "csv_lines": CSV_LINES,
    "submissions": SUBMISSIONS,
    "submission_rows": SUBMISSION_ROWS,
}
