"""Small edge-case input tables, each with a hot key that holds about a third of the rows.

All names, addresses and documents are synthetic, and malformed values are intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
INT_MAX = 2**31 - 1

# Strings that break naive comparison or sorting: the NFC and NFD forms of an accented letter,
# and characters whose UTF-16 order differs from their code point order.
UNICODE_EDGE_CASES = ["caf\u00e9", "cafe\u0301", "\uff5e", "\U0001f600"]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "daily_sales": _generate_daily_sales(rng),
        "sales_csv_lines": _generate_sales_csv_lines(rng),
        "churn_csv_lines": _generate_churn_csv_lines(rng),
        "case_reports": _generate_case_reports(rng),
        "housing_blocks": _generate_housing_blocks(rng),
        "people": _generate_name_value_rows(
            rng, [30] * 6 + [None, None, -1, 0, 999, *range(20, 40)]
        ),
        "person_jobs": _generate_name_value_rows(
            rng, [None, "", "Cook", "cook", *(f"Job {n}" for n in range(14))]
        ),
        "profile_docs": _generate_profile_docs(rng),
        "text_lines": _generate_text_lines(rng),
        "churn_accounts": _add_duplicates(
            rng, [_generate_account(rng) for _ in range(900)]
        ),
        "labelled_points": _generate_labelled_points(rng),
        "documents": _generate_documents(rng),
    }


def _maybe_inject_edge_case(rng, value, *edge_cases, share=0.15):
    return rng.choice(edge_cases) if rng.random() < share else value


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_sale(rng):
    non_hot_key = (
        rng.choice(["B1", "B1", "b1", "B1 ", "", None]),
        rng.choice([None, *range(8)]),
    )
    series_key = ("A1", 95955) if rng.random() < 1 / 3 else non_hot_key
    sales_date = date(2024, 10, 25) + timedelta(rng.randrange(45))
    quantity = _maybe_inject_edge_case(
        rng, rng.randrange(12), None, -3, 60, INT_MAX, -INT_MAX
    )
    price = _maybe_inject_edge_case(rng, rng.randrange(40, 44), None, INT_MAX, 0)
    revenue = (quantity or 0) * (price or 0) * rng.choice([1.0, 1.0, 0.9, 1.1])
    revenue = _maybe_inject_edge_case(
        rng, revenue, None, NAN, INF, -INF, -0.0, 0.0, share=0.4
    )
    return (
        *series_key,
        _maybe_inject_edge_case(rng, sales_date, None, date(2024, 11, 30)),
        quantity,
        revenue,
        price,
    )


def _generate_daily_sales(rng):
    load_times = [
        datetime(2024, 11, 2, 6),
        datetime(2024, 11, 30, 23, 59, 59),
        datetime(2024, 12, 1),
    ]
    duplicates = [("A1", 95955, date(2024, 11, 5), 2, 80.0, 40, load_times[0])] * 60
    return _add_duplicates(
        rng,
        [(*_generate_sale(rng), rng.choice(load_times)) for _ in range(1200)]
        + duplicates,
    )


def _generate_csv_line(rng, values, bad_cells):
    cells = ["" if value is None else str(value) for value in values]
    if bad_cells:
        cells = [
            _maybe_inject_edge_case(rng, cell, *bad_cells, share=0.02) for cell in cells
        ]
    cells = [
        f'"{cell}"' if "," in cell or rng.random() < 0.05 else cell for cell in cells
    ]
    malformed_rows = [
        cells[: rng.randrange(1, len(cells))],
        [*cells, "", "extra"],
        [""],
        ["   "],
    ]
    return ",".join(_maybe_inject_edge_case(rng, cells, *malformed_rows, share=0.08))


def _build_line_table(files):
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
        if line is not None
    ]
    return [(3 * index, *line) for index, line in enumerate(lines)]


_BAD_CELLS = [
    " ",
    "n/a",
    " 7",
    "7.5",
    "007",
    "+3",
    "1e2",
    "9999999999",
    "1,5",
    "12d",
    "Inf",
    "NaN",
]


def _generate_sales_csv_lines(rng):
    header = "store_code,product_code,sales_date,sales_qty,sales_rev,price"
    bad_cells = [*_BAD_CELLS, "2024-02-30", "2024-1-2"]
    return _build_line_table(
        {
            "tidy.csv": [
                header,
                *(_generate_csv_line(rng, _generate_sale(rng), []) for _ in range(150)),
            ],
            "dirty.csv": [
                header,
                *(
                    _generate_csv_line(rng, _generate_sale(rng), bad_cells)
                    for _ in range(250)
                ),
            ],
            "other.csv": [
                "flag,big,,huge",
                "TRUE,3000000000,,1" + "0" * 20,
                "false,1,,2",
            ],
        }
    )


def _generate_account(rng):
    tenure = rng.randrange(72)
    monthly_charges = round(rng.uniform(20, 120), 2)
    total_charges = round(tenure * monthly_charges * rng.uniform(0.8, 1.2), 2)
    label = int(
        rng.random() < 1 / (1 + math.exp(0.05 * tenure - 0.02 * monthly_charges))
    )
    payment_methods = ["Card"] * 8 + [
        "card",
        "Card ",
        "Cash, at counter",
        "Debit",
        "Debit",
        *UNICODE_EDGE_CASES,
    ]
    values = (
        _maybe_inject_edge_case(
            rng, f"C-{rng.randrange(500)}", "", *UNICODE_EDGE_CASES, share=0.05
        ),
        tenure,
        "Yes",
        _maybe_inject_edge_case(
            rng, rng.choice(["Rolling", "12 months"]), "Staff", "rolling", share=0.02
        ),
        "No",
        _maybe_inject_edge_case(
            rng, rng.choice(payment_methods), f"Rare {rng.randrange(99)}", share=0.01
        ),
        _maybe_inject_edge_case(rng, monthly_charges, NAN, INF, share=0.02),
        _maybe_inject_edge_case(rng, total_charges, NAN, -INF, share=0.02),
        ["No", "Yes"][label],
        _maybe_inject_edge_case(rng, label, -1, None, None, share=0.08),
    )
    return tuple(
        _maybe_inject_edge_case(rng, value, None, share=0.01) for value in values
    )


def _generate_churn_csv_lines(rng):
    columns = (
        "customerID,tenure,PhoneService,Contract,PaperlessBilling,PaymentMethod,"
        "MonthlyCharges,TotalCharges,Churn,ChurnInt"
    ).split(",")
    headers = {
        "match.csv": ",".join(columns),
        "quoted.csv": ",".join(f'"{name}"' for name in columns),
        "lower.csv": ",".join(columns).lower(),
        "reversed.csv": ",".join(reversed(columns)).upper(),
        "short.csv": ",".join(columns[:8]),
        "long.csv": ",".join([*columns, "Branch"]),
        "spaced.csv": ", ".join(columns),
        "blank.csv": "",
        "headless.csv": None,
    }
    files = {
        name: [
            header,
            *(
                _generate_csv_line(rng, _generate_account(rng), _BAD_CELLS)
                for _ in range(70)
            ),
            header,
        ]
        for name, header in headers.items()
    }
    return _build_line_table(files | {"only_header.csv": [headers["match.csv"]]})


def _generate_case_reports(rng):
    edge_case_dates = [
        None,
        "",
        "2023",
        "2023-3",
        " 2023-3-9 ",
        "2023-03-09T18:30",
        "2023-03-09 noon",
    ]
    edge_case_dates += [
        "2023-02-30",
        "09/03/2023",
        "20230309",
        "+2023-03-09",
        "\t2023-03-09",
        "0000",
    ]
    edge_case_dates += ["2023-03 x", "2023-03-09\n", "1e3", "2023-003-09"]
    locations = ["United States"] * 14 + [
        None,
        "",
        *UNICODE_EDGE_CASES,
        *(f"Land {n}" for n in range(20)),
    ]
    rows = [
        (
            rng.choice(locations),
            rng.choice([None, "North", " 12 ", "7.5", *UNICODE_EDGE_CASES]),
            None,
            _maybe_inject_edge_case(
                rng, f"2023-03-{rng.randint(1, 9):02d}", *edge_case_dates, share=0.3
            ),
            _maybe_inject_edge_case(rng, rng.randrange(4), None, -5, 2**40),
            _maybe_inject_edge_case(rng, rng.randrange(3), None),
            None,
            _maybe_inject_edge_case(rng, rng.random(), None, NAN),
            rng.choice([None, "", "NaN", "tests"]),
        )
        for _ in range(400)
    ]
    return _add_duplicates(rng, rows) + [
        ("Silent", None, "1", "2023", None, None, 5, None, None)
    ]


def _generate_housing_blocks(rng):
    rows = [
        (
            _maybe_inject_edge_case(rng, rng.uniform(-5, 5), INF, None),
            _maybe_inject_edge_case(rng, rng.uniform(-5, 5), -0.0, None),
            _maybe_inject_edge_case(rng, rng.randrange(50), None, INT_MAX),
            _maybe_inject_edge_case(rng, rng.randrange(30), None, 500, 500, share=0.5),
            _maybe_inject_edge_case(rng, 0, None),
            rng.randrange(900),
            7,
            _maybe_inject_edge_case(rng, rng.uniform(1, 9), NAN, None),
            _maybe_inject_edge_case(rng, 650000.0, INF, -INF),
        )
        for _ in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_name_value_rows(rng, values):
    names = ["Ann Lee"] * 12 + [
        None,
        "",
        "ann lee",
        "Ann Lee ",
        "Unknown",
        *UNICODE_EDGE_CASES,
    ]
    rows = [
        (
            _maybe_inject_edge_case(
                rng, rng.choice(names), f"Person {rng.randrange(60)}", share=0.4
            ),
            value,
        )
        for value in rng.choices(values, k=120)
    ]
    return _add_duplicates(rng, rows)


def _generate_profile_text(rng):
    edge_case_ages = [
        None,
        "41",
        "forty",
        "4.5",
        29.75,
        -0.5,
        True,
        2**31,
        -(2**31),
        [3],
    ]
    user = {
        "name": _maybe_inject_edge_case(
            rng, "Ann Lee", None, 7, "", *UNICODE_EDGE_CASES, share=0.6
        ),
        "age": _maybe_inject_edge_case(
            rng, rng.randrange(90), *edge_case_ages, share=0.5
        ),
        "email": rng.choice(
            ["a@example.invalid", "", None, False, {"b": 1, "a": [None]}]
        ),
        "hobbies": rng.choice(
            [[], ["go", "Go", "go"], "go", [{"x": 1}, "chess"], {"0": "go"}]
        ),
        "address": rng.choice(
            [{"city": "Port"}, {"city": 12}, {"City": "Port"}, "Port", None]
        ),
    }
    document = {
        "user": {key: value for key, value in user.items() if rng.random() < 0.9},
        "status": rng.choice(["on", "on", "off", None, True, {"z": 1, "a": "b"}]),
        "tags": rng.choice(
            [["a"], ["b", "a", "b", ""], [1, None, ["a"]], UNICODE_EDGE_CASES, None]
        ),
        rng.choice(["Status", "ref.code", "it's", "", "a b"]): [[{"deep": [1.5]}], {}],
    }
    document = _maybe_inject_edge_case(
        rng, document, [document], None, 5, "text", True, {}, {"user": []}
    )
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        " ",
        text[:-1],
        f"{text} x",
        f"{text},{text}",
        "{'a': 1}",
        "{}]",
        "{},0]",
    ]
    malformed += [
        '{"a":1,"a":2}',
        '[{"b":{"a":1,"\\u0061":2}}]',
        '{"a":1,"a":2',
        '{"a":1,"a":2} x',
    ]
    return _maybe_inject_edge_case(rng, f" {text}\n", *malformed, share=0.2)


def _generate_profile_docs(rng):
    ids = [1] * 20 + [None, None, *range(2, 40)]
    rows = [
        (doc_no, rng.choice([-1, 2, 10]), rng.choice(ids), _generate_profile_text(rng))
        for doc_no in rng.sample(range(1000), 300)
    ]
    batch_without_valid_documents = [(1000, 5, 1, "{")]
    return rows + batch_without_valid_documents


def _generate_text_line(rng):
    vocabulary = ["the"] * 8 + [
        "",
        "The",
        "a\tb",
        "a\u00a0b",
        "end.\r",
        *UNICODE_EDGE_CASES,
    ]
    words = [
        _maybe_inject_edge_case(
            rng, rng.choice(vocabulary), f"w{int(rng.expovariate(0.1))}", share=0.4
        )
        for _ in range(rng.randrange(12))
    ]
    return _maybe_inject_edge_case(rng, " ".join(words), None, share=0.05)


def _generate_text_lines(rng):
    start = datetime(2024, 3, 30, 22)
    rows = [
        (
            line_id,
            _maybe_inject_edge_case(rng, start + timedelta(minutes=3 * line_id), None),
            _generate_text_line(rng),
        )
        for line_id in range(150)
    ]
    return _add_duplicates(rng, rows + [rows[5]] * 70)


def _generate_documents(rng):
    texts = [
        "\n".join(_generate_text_line(rng) or "" for _ in range(rng.randrange(5)))
        for _ in range(80)
    ]
    return [
        (doc_id, text, "en", "made-up", 0) for doc_id, text in enumerate([*texts, None])
    ]


def _generate_labelled_points(rng):
    def generate_feature(label):
        return _maybe_inject_edge_case(
            rng, round(rng.gauss(label, 1), 1), None, NAN, INF, -0.0, 0.0, 0.0
        )

    labels = [rng.randrange(2) for _ in range(400)]
    return [
        (
            point_id,
            _maybe_inject_edge_case(rng, label, None, -1, 2),
            generate_feature(label),
            generate_feature(-label),
        )
        for point_id, label in enumerate(labels)
    ]
