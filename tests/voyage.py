"""Test tables large enough for model training: generated families plus all edge-case rows.

All passengers are synthetic. Most men die, while the women and children in a family mostly share
the same outcome, so the achievable accuracy is about 5/6.
"""

import csv
import io

import numpy as np

from muster.sources.raw_csv import LABELLED_HEADER
from tests import awkward

NUM_FAMILIES = 800
FIRST_ID = 1_000


def _generate_family(family_id, rng):
    """Yield one row per family member, without the passenger ID."""
    family_size = int(rng.integers(1, 5))
    pclass = int(rng.integers(1, 4))
    has_group_ticket = rng.random() < 1 / 3
    ticket = "GROUP 77" if has_group_ticket else str(20_000 + 10 * family_id)
    fare = round(rng.uniform(5, 15) * family_size * (4 - pclass), 2)
    cabin = f"{rng.choice(list('ABC'))}{family_id}" if pclass == 1 else None
    port = str(rng.choice(list("SSSCQ")))
    family_survives = rng.random() < (0.95 if pclass < 3 else 0.7)
    for _ in range(family_size):
        is_female = rng.random() < 0.4
        age = float(rng.integers(1, 70))
        title = [["Mr", "Master"], ["Mrs", "Miss"]][is_female][age < 16]
        noise_free_label = family_survives and (is_female or age < 16)
        survived = int(noise_free_label != (rng.random() < 0.11))
        name = f"Kin{family_id}, {title}. Sam"
        sex = "female" if is_female else "male"
        observed_age = age if rng.random() < 0.8 else None
        yield survived, pclass, name, sex, observed_age, family_size - 1, 0, ticket, fare, cabin, port


def _to_csv_lines(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = [LABELLED_HEADER, *buffer.getvalue().splitlines()]
    return [
        ("voyage.csv", line_no, awkward.MIDNIGHT, line)
        for line_no, line in enumerate(lines, 1)
    ]


def tables():
    rng = np.random.default_rng(11)
    members = [
        member
        for family_id in range(NUM_FAMILIES)
        for member in _generate_family(family_id, rng)
    ]
    passengers = [
        (passenger_id, *member) for passenger_id, member in enumerate(members, FIRST_ID)
    ]
    train = [row for row in passengers if row[0] % 5]
    test = [row for row in passengers if row[0] % 5 == 0]
    labels = [
        (
            passenger_id,
            survived,
            "public" if passenger_id % 2 else "private",
            awkward.MIDNIGHT,
        )
        for passenger_id, survived, *_ in test
    ]
    generated_tables = {
        "passengers_train": train,
        "passengers_test": [(passenger_id, *rest) for passenger_id, _, *rest in test],
        "holdout_labels": labels,
        "csv_lines": _to_csv_lines(train),
    }
    return {
        name: [*rows, *generated_tables.get(name, [])]
        for name, rows in awkward.TABLES.items()
    }
