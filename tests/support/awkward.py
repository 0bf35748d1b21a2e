"""Generate a small random ledger with frequent ties, nulls, duplicates and orphaned foreign keys.

All data is synthetic, including the email addresses and the malformed dump lines.
Values are drawn from low-cardinality pools so that rows collide in every way the tables allow.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support.rows import (
    account,
    cursor,
    day,
    make_dump_lines,
    link,
    money,
    page,
    profile,
    request,
    response,
    txn,
    user,
)

USERS = ["1", "2", "3", "007", "5", "6"]
ITEMS = [f"i{n}" for n in range(9)]
ACCOUNTS = [f"a{n}" for n in range(12)]
TEXTS = [
    "Shop",
    "",
    " Shop ",
    "NULL",
    'say "hi", ok',
    "two\nlines",
    "back\\slash\t",
    "商店 😀",
]
MERCHANTS = [
    None,
    "",
    " ",
    "Café Luna",
    "Café Luna",
    "café luna",
    "Café Lunas",
    "😀😀😀",
    "￿",
]
AMOUNTS = [
    0,
    "0.004",
    "0.005",
    "9.9999",
    10,
    10,
    10,
    "12.5",
    8,
    100,
    750,
    -10,
    -10,
    -8,
    "-0.005",
]
CATEGORIES = ["Food", "food", "Uncategorized", ""]
ERRORS = [None] * 6 + [
    "ITEM_LOGIN_REQUIRED",
    "400 ITEM_LOGIN_REQUIRED",
    "item_login_required",
    "",
]
CURSORS = [None, "", "c1", "c2", "c3", "c4"]
EMAILS = [
    None,
    "",
    " \t",
    "1@MAIL.example",
    " new@mail.example\n",
    "NEW@mail.example",
    "É@x",
]
NUMBERS = [
    None,
    "",
    "0",
    " 12.5 ",
    "+5.",
    ".00005",
    "1e3",
    "1e14",
    "1,000",
    "nan",
    "12d",
    "٣",
]
DATES = [
    None,
    None,
    "",
    "2026-04-20",
    "2026-05-03",
    "2026-05",
    "2026-02-30",
    " 2026-05-01",
]


def generate_edge_case_tables(seed):
    """Return generated rows for all twelve tables, keyed by table name."""
    generator = _RowGenerator(seed)
    choice = generator.choice
    return {
        "app_users": [user(user_id) for user_id in USERS[:5]],
        "user_profiles": [generator.stored_profile(user_id) for user_id in USERS[1:]],
        "bank_links": [link(item, choice([*USERS[:4], "6"])) for item in ITEMS[:8]],
        "bank_accounts": [
            generator.stored_account(account_id) for account_id in ACCOUNTS[:10]
        ],
        "bank_transactions": generator.ledger(),
        "sync_state": [
            cursor(item, choice(CURSORS), choice([None, 0, 9, 20]))
            for item in ITEMS[1:]
        ],
        "category_rules": [
            {"user_id": user_id, "merchant": merchant, "category": choice(CATEGORIES)}
            for user_id in USERS
            for merchant in generator.sample(MERCHANTS[1:], 4)
        ],
        "budgets": [
            {
                "user_id": user_id,
                "category": category,
                "target": money(choice([0, -1, 10, "760.004"])),
            }
            for user_id in USERS[1:]
            for category in generator.sample(CATEGORIES, 3)
        ],
        "feed_pages": generator.with_copies(
            generator.feed_page(item, seq)
            for item in ITEMS
            for seq in generator.sample(range(30), 14)
        ),
        "account_responses": generator.with_copies(
            generator.listing(item, seq)
            for item in ITEMS[1:]
            for seq in generator.sample(range(20), 6)
        ),
        "user_requests": generator.with_copies(
            generator.user_request(n) for n in range(160)
        ),
        "legacy_rows": make_dump_lines(*(generator.dump_line() for _ in range(500))),
    }


class _RowGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def several(self, factory):
        return self.maybe(
            [self.maybe(factory(), 0.05) for _ in range(self.randrange(4))]
        )

    def moment(self):
        return datetime(2026, 4, 27) + timedelta(hours=12 * self.randrange(70))

    def with_copies(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows)
        return rows

    def payment(self, transaction_id):
        return txn(
            transaction_id,
            self.choice(AMOUNTS),
            self.choice([self.randrange(-8, 4), self.randrange(-130, 30)]),
            self.choice([ACCOUNTS[0], self.choice(ACCOUNTS)]),
            name=self.choice(TEXTS),
            merchant_name=self.choice(MERCHANTS),
            pending=self.random() < 0.2,
            iso_currency_code=self.choice([None, "USD", "usd", ""]),
        )

    def ledger(self):
        rows = [self.payment(f"t{n}") for n in range(900)]
        for account_id in ACCOUNTS:
            interval_days = self.choice([7, 14, 30])
            rows += [
                txn(
                    f"{account_id}-{n}",
                    self.choice([8, 10, 10, 12]),
                    -n * interval_days,
                    account_id,
                    name=f"Every {interval_days}",
                )
                for n in range(self.randrange(3, 7))
            ]
        ids = self.sample(range(-5, 5000), len(rows))
        return [{**row, "id": row_id} for row, row_id in zip(rows, ids, strict=True)]

    def stored_profile(self, user_id):
        amount_columns = ("monthly_income", "savings_goal_amount", "debt_payoff_goal")
        amounts = {
            name: money(self.choice([None, 0, -5, 500])) for name in amount_columns
        }
        return profile(
            user_id,
            savings_goal_date=self.maybe(day(self.choice([0, 31, 90]))),
            **amounts,
        )

    def stored_account(self, account_id):
        return account(
            account_id,
            self.choice(ITEMS),
            name=self.choice(TEXTS),
            type=self.choice(["depository", "depository", "credit", "Loan"]),
            subtype=self.choice([None, "", "savings"]),
            mask=self.choice([None, "0042", "0042"]),
            current_balance=self.maybe(money(self.choice(AMOUNTS))),
        )

    def entry_id(self):
        return self.choice(
            [None, "", *(f"t{self.randrange(860, 960)}" for _ in range(18))]
        )

    def feed_page(self, item_id, page_seq):
        def make_entry():
            return {
                k: self.maybe(v, 0.03) for k, v in self.payment(self.entry_id()).items()
            }

        return {
            **page(
                page_seq, item_id, fetched_at=self.moment(), landed_at=self.moment()
            ),
            "error_code": self.choice(ERRORS),
            "request_cursor": self.choice(CURSORS),
            "next_cursor": self.choice(CURSORS),
            "has_more": self.choice([None, False, True, True]),
            "added": self.several(make_entry),
            "modified": self.several(make_entry),
            "removed": self.several(lambda: {"transaction_id": self.entry_id()}),
        }

    def listing(self, item_id, snapshot_seq):
        def make_entry():
            record = self.stored_account(self.choice(["", *ACCOUNTS]))
            record["balances"] = {
                "current": record["current_balance"],
                "iso_currency_code": "EUR",
            }
            return {name: self.maybe(value, 0.05) for name, value in record.items()}

        return response(
            snapshot_seq,
            item_id,
            fetched_at=self.moment(),
            error_code=self.choice(ERRORS),
            item=self.maybe(
                {"item_id": self.choice([item_id, item_id, None, self.choice(ITEMS)])}
            ),
            accounts=self.several(make_entry),
        )

    def user_request(self, request_id):
        kinds = ["register", "profile", "link", "report", "report"] * 6
        rare_kinds = {
            1: "delete",
            2: "refresh",
            3: "refresh",
            **dict.fromkeys(range(4, 10), "backfill"),
        }
        profile_form = {
            **{
                name: self.choice(TEXTS + EMAILS)
                for name in ("first_name", "last_name")
            },
            **{
                name: self.choice(NUMBERS)
                for name in ("monthly_income", "debt_payoff_goal")
            },
            "savings_goal_date": self.choice(DATES),
            "preferred_currency": self.choice([None, "", " eur"]),
        }
        view_args = {
            "start_date": self.choice(DATES),
            "end_date": self.choice(DATES),
            "include_pending": self.choice([None, "TRUE", "true ", "1"]),
            "max_rows": self.choice([None, -3, 0, 2]),
            "merchants": self.several(lambda: self.choice(MERCHANTS + TEXTS)),
        }
        return request(
            request_id,
            rare_kinds.get(request_id) or self.choice(kinds),
            self.choice([None, "", "9", *USERS, *USERS]),
            requested_at=self.moment(),
            email=self.choice(EMAILS),
            item_id=self.choice([None, "", "i1", "i1 ", "new", "newer"]),
            reset_cursor=self.choice([None, True, False]),
            profile_form=self.maybe(profile_form),
            view_args=self.maybe(view_args),
        )

    def dump_line(self):
        values = {
            "user_id": self.choice([int, str])(self.randrange(1, 60)),
            "email": f"{self.randrange(1, 50)}@mail.example",
            "created_at": self.choice(
                ["2026-01-02 03:04:05"] * 6 + ["2026-01-02", "2026-01-02 24:00:01"]
            ),
            "item_id": f"i{self.randrange(40)}",
            "account_id": f"a{self.randrange(30)}",
            "transaction_id": f"t{self.randrange(885, 915)}",
            "name": self.choice(TEXTS),
            "merchant_name": self.choice(MERCHANTS),
            "type": "credit",
            "amount": self.choice(
                [10, -0.00005, "12.5", 1e3, 10, 8.25, self.choice(NUMBERS)]
            ),
            "monthly_income": self.choice([None, 5, self.choice(NUMBERS)]),
            "date": self.choice(["2026-05-01"] * 3 + [self.choice(DATES)]),
            "pending": self.choice([0, 1, "0", "1", 0, 1, 2, True]),
        }
        text = json.dumps(
            {k: self.maybe(v, 0.02) for k, v in values.items() if self.maybe(k, 0.02)}
        )
        malformed = self.choice(
            [None, "", "[]", "null", f"[{text}]", text[:-9], f"{text} x"]
        )
        tables = [
            "app_users",
            "user_profiles",
            "bank_links",
            "bank_accounts",
            "sync_state",
            "notes",
        ]
        return (
            self.choice([*tables, *["bank_transactions"] * 2]),
            self.maybe(text) or malformed,
        )
