"""Small input tables covering edge cases. All names, questions, responses and malformed files are synthetic."""

LEDGER = [
    (1, "Settled, flagged", "2026-01-01", 5000, 5000, 100),
    (1, "Overpaid", "2026-01-01", 100, 150, 200),
    (1, "At the threshold", "2026-02-01", 6000, 1000, 50),
    (2, 'A cent "above"', "2026-02-01", "6000.01", 1000, 50),
    (2, 'A cent "above"', "2026-02-01", "6000.01", 1000, 50),
    (2, None, "2026-02-01", "6000.01", 1000, 50),
    (3, "Large\\clean", "2025-02-15", 9000, 0, "77.70"),
    (4, "Not\r\nregistered", "2024-07-01", 9000, 0, 10),
    (4, "", "2026-06-30", 200, 200, 200),
    (5, " Élve padded ", "2026-08-01", 200, 0, None),
    (5, "NA", None, "0.01", 0, "0.01"),
    (6, "Unknown flags ☕", "2026-05-31", "0.50", "0.25", 1),
    (7, "No payment known", "2026-05-01", 200, None, 5),
    (7, "Credit note", "2026-04-01", -300, 0, 5),
    (7, "Huge", "2025-06-30", "987654321098.77", "0.02", 5),
    (8, "Only\nbill", "2025-06-29", "1234.55", "0.02", 40),
    (None, "Nobody", "2026-03-01", 700, 100, 20),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]

REGISTRY = [
    (1, True, True),
    (2, False, True),
    (3, False, False),
    (5, True, None),
    (6, None, False),
    (7, True, False),
    (8, None, True),
    (99, True, True),
]

REGISTRY_UPDATES = [
    (1, 1, " n ", "FALSE", "2026-04-05T00:00"),
    (1, 1, " n ", "FALSE", "2026-04-05T00:00"),
    (2, 1, "Y", "1", "2026-04-01T00:00"),
    (3, 3, "0", "0", "2026-04-02T00:00"),
    (4, 3, "true", "maybe", "2026-04-02T00:00"),
    (5, 4, "y", " NA ", "2026-04-03T00:00"),
    (6, None, "Y", "Y", "2026-04-03T00:00"),
    (7, 2, "N", "N", None),
    (8, 5, "TRUE", "", "2026-04-04T00:00"),
    (9, 7, None, "na", "2026-04-04T00:00"),
    (10, 500, "?", "yes", "2026-04-04T00:00"),
    (11, None, None, None, None),
]

HEADER = "Debtor_ID,Debtor_Name,Billing_Month,Original_Debt,Amount_Paid,Cost_To_Acquire"

LEDGER_FILES = [
    (
        "plain.csv",
        "2026-04-01T00:00",
        f"{HEADER}\n1,Ann,2026-01-01,100,20,5\n9,Bo,2026-01-01,100,20,5\n",
    ),
    (
        "resent.csv",
        "2026-04-01T00:00",
        f"{HEADER}\n1,Ann,2026-01-01,100,30,5\n1,Ann,2026-01-01,100,30,5",
    ),
    (
        "shuffled.csv",
        "2026-04-02T00:00",
        '\ufeff"Amount_Paid",Note, Debtor_ID ,Cost_To_Acquire,Original_Debt,Billing_Month,Debtor_Name,Debtor_ID\r\n'
        '\r\n+1.5,TRUE,+002,NA, 7000 ,2026-02-01," Cy, ""the\r\nsecond""\\ ",junk,surplus\r\n'
        "0,false,10\r\n"
        ',,,,,,"never closed, 1\n',
    ),
    ("header_only.csv", "2026-04-03T00:00", HEADER + "\n"),
    (
        "lower_case.csv",
        "2026-04-03T00:00",
        HEADER.lower() + "\n1,Ann,2026-01-01,1,1,1\n",
    ),
    ("foreign.csv", "2026-04-03T00:00", "Debtor_ID,Amount,,NA\nx,1.234,2026-02-28,\n"),
    (
        "unfit.csv",
        "2026-04-04T00:00",
        f"{HEADER}\n1,Ann,2026-02-30,1e3,1,1\n9223372036854775808,Bo,,1.234,1,1\n",
    ),
    ("blank.csv", "2026-04-05T00:00", "\n\r\n"),
    ("null.csv", "2026-04-05T00:00", None),
]

BANK_DEBT = [
    (1, 900, 100, "Level 0"),
    (2, "999.99", None, "Level 0"),
    (3, 1000, 150, "Level 1"),
    (3, 1100, 999, "Level 1"),
    (4, 600, 70, "Level 0"),
    (5, 500, 65, "Level 0"),
    (6, "1499.99", 400, "Level 1"),
    (7, 1950, "10.01", "Level 1"),
    (7, 1950, "10.02", "Level 1"),
    (8, 1950, 0, "Level 2"),
    (9, 2000, "60.02", "Level 2"),
    (10, 3050, 800, None),
    (11, 2000, 900, None),
    (None, None, 5, "Level 4"),
    (None, None, None, None),
]

COLLECTIONS = [
    ("C1", 50, 100, "HIGH", 10, "Paid", "Card", 5),
    ("C1", 50, 100, "HIGH", 10, "Paid", "Card", 5),
    ("C1", 50, 100, " high", 10, "paid", "card ", 5),
    ("c1", 50, 0, "Medium", None, "Unpaid", "Home", None),
    ("C2", 50, None, None, 3, None, None, 9),
    ("C3", -20, 400, "Severe", 0, "Paid", "Study", 12),
    ("C4", 9000, 9500, "critical", 400, "Paid", "Home", 300),
    (None, None, 100, "Low", 1, "Paid ", "Card", 5),
    (None, 300, 300, "Low", 90, "Written Off", "Card", 25),
]

INVOICES = [
    ("K1", 300, 0, 30, 12, 4, -2),
    ("K1", 300, 1, 30, 12, 4, 9),
    ("K1", 300, 2, None, 13, 5, 30),
    ("K2", -4000, 0, 60, None, 1, 0),
    ("K2", 80, None, 60, 2, 2, None),
    ("C1", None, 0, 14, 40, None, -1),
    (None, 25000, 1, 14, 3, 1, 45),
]

LOANS = [
    ("C1", 50, 100, 5, "Closed"),
    ("C1", -5, 0, None, "closed"),
    (None, None, 10, 0, None),
    ("L2", 10, None, 7, "Open"),
]

QUESTIONS = list(
    enumerate(
        [
            "how many accounts are flagged",
            "Biggest LOSS?",
            "average of the blacklisted",
            "mean balance",
            "mean  balance",
            "Total accounts",
            "please stop",
            "hello",
            None,
            "",
            "Debtor_0002",
            "is co-DEBTOR\t8 critical, or debtor 1?",
            "debtor #1 worth pursuing?",
            "debtor  1",
            "debtor 99",
            "debtor 99999999999999999999 or debtor 1, flagged",
            "debtor" + "0" * 30 + "4",
            "word " * 5000 + "debtor5 alert",
        ]
    )
)

RATE_RESPONSES = [
    (1, "2025-02-15T23:59:59.999999", 200, '{"rates": {"ZAR": 18}}'),
    (2, "2025-06-30T00:00", 429, '{"rates": {"ZAR": 19.5}}'),
    (3, "2025-07-01T00:00", None, None),
    (4, "2025-07-02T00:00", 200, '{"rates"'),
    (5, "2025-07-03T00:00", 200, '{"rates": {"ZAR": 17.5}} trailing'),
    (6, "2025-07-04T00:00", 200, '{"rates": {"ZAR": "17.5"}}'),
    (7, "2025-07-05T00:00", 200, '{"rates": {"zar": 17.5}}'),
    (8, "2025-07-06T00:00", 200, '{"rates": {"ZAR": 1000000}}'),
    (9, "2025-07-07T00:00", 200, '{"rates": {"ZAR": null}}'),
    (10, "2025-07-08T00:00", 200, '{"rates": {"ZAR": true}}'),
    (11, "2025-07-09T00:00", 200, "null"),
    (12, "2025-07-10T00:00", 200, None),
    (13, "2026-02-01T08:00", 200, '{"rates": {"ZAR": 1.725e1}}'),
    (15, "2026-06-30T23:00", 200, '{"rates": {"ZAR": 17.1234565}}'),
    (14, "2026-06-30T23:00", 200, '{"rates": {"ZAR": 10}}'),
    (16, "2026-07-01T00:00", 200, '{"rates": {"ZAR": 20}}'),
]

SAVED_QUERIES = [
    (1, "select * from LEDGER; -- everything"),
    (
        2,
        "SELECT sum(remaining_balance) AS Remaining_Balance FROM ledger WHERE risk_tier = 'Watch'",
    ),
    (3, "SELECT * FROM ledger WHERE debtor_name = 'drop; delete'"),
    (4, "DROP VIEW ledger"),
    (5, "SELECT * FROM ledger; DROP VIEW ledger"),
    (6, "SELECT credit_score FROM ledger"),
    (7, "SELECT CAST(debtor_name AS INT) AS number FROM ledger"),
    (8, None),
    (9, "select * from LEDGER; -- everything"),
]

EDGE_CASE_ROWS = {
    "master_ledger": LEDGER,
    "risk_registry": REGISTRY,
    "registry_updates": REGISTRY_UPDATES,
    "ledger_files": LEDGER_FILES,
    "bank_debt": BANK_DEBT,
    "collections": COLLECTIONS,
    "invoice_delay": INVOICES,
    "synthetic_banking": LOANS,
    "questions": QUESTIONS,
    "rate_responses": RATE_RESPONSES,
    "saved_queries": SAVED_QUERIES,
}
