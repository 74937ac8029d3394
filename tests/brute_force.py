"""Brute-force reference implementations for verifying the library's results on small inputs."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

REQUIRED_COLUMNS = [
    "Debtor_ID",
    "Debtor_Name",
    "Billing_Month",
    "Original_Debt",
    "Amount_Paid",
    "Cost_To_Acquire",
]
INVALID_VALUE = object()


def newton_fit(features, labels):
    """Fit a logistic regression with intercept and return the estimates, standard errors and residual deviance."""
    x = np.column_stack([np.ones(len(labels)), np.asarray(features, float)])
    y = np.asarray(labels, float)
    estimates = np.zeros(x.shape[1])

    def deviance(coefficients):
        return 2 * np.logaddexp(0, (1 - 2 * y) * (x @ coefficients)).sum()

    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -x @ estimates))
        fisher_information = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(fisher_information, x.T @ (y - p))
        while deviance(estimates + step) > deviance(estimates) + 1e-9:
            step /= 2
        estimates = estimates + step
    return (
        estimates,
        np.sqrt(np.diag(np.linalg.inv(fisher_information))),
        deviance(estimates),
    )


def pairwise_auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.mean(margins > 0) + np.mean(margins == 0) / 2) if margins.size else None


def standard_probability(debt, paid):
    if debt is None or paid is None:
        return None
    balance = float(debt - paid)
    return 1 / (
        1 + math.exp(-(1.2 - 0.00015 * balance - 1.5 * (balance / float(max(debt, 1)))))
    )


def to_cents(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_file(text):
    """Parse CSV text into a header and records, truncating or padding each record to the header's length."""
    lines = csv.reader(
        io.StringIO((text or "").removeprefix("\ufeff"), newline=""),
        skipinitialspace=True,
    )
    header, *records = [
        [field.strip(" ") for field in line] for line in lines if line
    ] or [[]]
    padded = ((record + [""] * len(header))[: len(header)] for record in records)
    return header, [
        [None if field in ("", "NA") else field for field in record]
        for record in padded
    ]


def is_digits(text):
    return text.isascii() and text.isdigit()


def split_number(text):
    """Return the integer and fractional digits, or None if the text is not a plain decimal number."""
    integer, point, fraction = (text[1:] if text[0] in "+-" else text).partition(".")
    return (
        (integer, fraction)
        if is_digits(integer) and (not point or is_digits(fraction))
        else None
    )


def parse_value(column, text):
    if text is None or column == "Debtor_Name":
        return text
    if column == "Billing_Month":
        try:
            return (
                date.fromisoformat(text)
                if date.fromisoformat(text).isoformat() == text
                else INVALID_VALUE
            )
        except ValueError:
            return INVALID_VALUE
    parts = split_number(text)
    if column == "Debtor_ID":
        return (
            int(text)
            if parts and not parts[1] and -(2**63) <= int(text) < 2**63
            else INVALID_VALUE
        )
    return (
        Decimal(text)
        if parts and len(parts[0]) <= 16 and len(parts[1]) <= 2
        else INVALID_VALUE
    )


def load_file(text):
    """Return a file's schema validation result and, if the file is valid, its typed records."""
    header, records = parse_file(text)
    shape = (len(records), len(header))
    if missing := [name for name in REQUIRED_COLUMNS if name not in header]:
        return ("missing_columns", ",".join(missing), None, *shape), []
    parsed = [
        tuple(
            parse_value(name, record[header.index(name)]) for name in REQUIRED_COLUMNS
        )
        for record in records
    ]
    errors = [
        name
        for record in parsed
        for name, value in zip(REQUIRED_COLUMNS, record)
        if value is INVALID_VALUE
    ]
    if errors:
        return (
            "type_mismatch",
            ",".join(name for name in REQUIRED_COLUMNS if name in errors),
            len(errors),
            *shape,
        ), []
    return ("ok", None, 0, *shape), parsed


def profile_file(text, max_records=5000):
    header, records = parse_file(text)
    type_checks = {
        "boolean": lambda value: value.lower() in ("true", "false"),
        "number": split_number,
        "date": lambda value: parse_value("Billing_Month", value) is not INVALID_VALUE,
    }
    for position, name in enumerate(header):
        cells = [record[position] for record in records[:max_records]]
        values = [cell for cell in cells if cell is not None]
        inferred_type = next(
            (
                type_name
                for type_name, check in type_checks.items()
                if all(map(check, values))
            ),
            "string",
        )
        yield position + 1, name, inferred_type, len(cells), len(cells) - len(
            values
        ), next(iter(values), None)
