"""Generate small shop datasets with valid primary keys and otherwise dirty data.

All names, passwords, card numbers and malformed files here are synthetic test data.
"""

import json
from datetime import date
from decimal import Decimal
from itertools import cycle
from random import Random

from tests.support import timestamp_at_minute

GENRES = [
    "Drama",
    "Drama",
    "Sci-Fi",
    "Fantasy",
    "Short",
    "drama",
    "Drama ",
    "",
    "Épica",
    "x" * 33,
]
WORDS = [
    "Lord",
    "LORD",
    "Ring",
    "rang",
    "100%",
    "a_b",
    "up\\down",
    "Été",
    "🎬",
    "two\nlines",
    "ｚ",
]
SUFFIXES = [
    " (1998)",
    ", The (1998)",
    " (1998/I)",
    " (1998) (TV)",
    " (????)",
    " (1998)\n",
    "",
]
YEARS = [
    "1998",
    "1998",
    "1994-1996",
    "1998-",
    "1949",
    "1949-1951",
    "2015",
    "0000",
    "",
    "c. 1998",
]
NAMES = [
    "Drovenix, Talbrin",
    "Quolathar, Ysmerra",
    "Ærø, Ana",
    "ｚed, Zoe",
    "🎬, Clip",
    "",
]
TEXTS = [
    "1 Elm St",
    "",
    " ",
    "NULL",
    "\\N",
    'tab\t"q"\r\nend\\',
    "€ ¤ Šœ 🎬?",
    "🎬" * 50,
    "y" * 51,
]
EMAILS = [
    "ann@mail.org",
    "ANN@mail.org",
    "a.b@mail.org",
    "É@mail.org",
    "é@mail.org",
    "b@c.de\n",
    "",
]
SEARCHES = [
    "lord",
    "R_NG",
    "100%",
    "%",
    "_",
    "",
    "up\\d",
    "ÉTÉ",
    "o_l",
    "(199_)",
    "l%g",
    "🎬 ",
    "zzz",
]
GENRE_LISTS = [
    [],
    [None],
    ["Drama"],
    ["Dr%", "Short"],
    ["Sci_Fi", None],
    ["drama"],
    [""],
    ["_%"],
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, deterministically for a given seed."""
    generator = _RandomDataGenerator(seed)
    return {
        "customers": [generator.customer(key) for key in range(-1, 30)],
        "shop_orders": [generator.order(key) for key in range(-1, 130)],
        "orderdetail": generator.with_copies([generator.line() for _ in range(420)]),
        "products": [generator.product(key) for key in range(-1, 24)],
        "inventory": [generator.stock(key) for key in range(1, 26)],
        "movies": [generator.movie(key) for key in range(-1, 60)],
        "people": list(zip(range(-1, 20), cycle([*NAMES, None]))),
        "credits": generator.with_copies([generator.credit() for _ in range(380)]),
        "movie_attributes": list(
            dict.fromkeys(generator.attribute() for _ in range(330))
        ),
        "store_requests": generator.events(900, generator.request),
        "account_events": generator.events(260, generator.account_event),
        "order_changes": generator.events(200, generator.order_change),
    }


class _RandomDataGenerator(Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.pick(alternatives)

    def key(self, count: int) -> int:
        """Return a random id, skewed towards hot key 1 and sometimes outside the table's range."""
        return 1 if self.random() < 0.2 else self.randrange(-1, count + 3)

    def money(self):
        return self.maybe(
            Decimal(self.choice([0, -105, 10, 25, self.randrange(3000)])) / 100
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def events(self, count: int, make_payload) -> list[dict]:
        ids = self.sample(range(-5, count * 2), count)
        return self.with_copies(
            [
                {
                    "event_id": key,
                    "ts": timestamp_at_minute(self.randrange(120)),
                    **make_payload(),
                }
                for key in ids
            ]
        )

    def form(self) -> dict:
        return {
            "username": self.mostly(
                f"member{self.randrange(70)}", ["abc12", "Member1", "member1\n"]
            ),
            "email": self.mostly(f"m{self.randrange(50)}@mail.org", EMAILS),
            "address1": self.mostly("1 Elm St", TEXTS),
            "creditcard": self.mostly(
                f"{self.randrange(50):016d}", ["0000", "", "1" * 15]
            ),
            "password": self.maybe("made-up"),
        }

    def customer(self, customer_id: int) -> dict:
        return self.form() | {
            "customerid": customer_id,
            "address2": self.pick(TEXTS),
            "city": self.pick(["herman", "Herman", "herman ", "oslo", ""]),
            "creditcardtype": self.pick(["VISA", "VISA", "Visa", "ALL", ""]),
            "balance": self.choice([-5, 0, 2500, 10**6, 10**10]),
            "loyalty": self.choice([0, 2500, 10**6]),
        }

    def order(self, order_id: int) -> tuple:
        order_date = date(
            self.choice([2013, 2016, 2016, 2020, 2021, 2022]), 4, self.choice([1, 30])
        )
        status = self.maybe(
            self.choice(["Paid", "Paid", "Shipped", "paid", "", "cart"]), 0.4
        )
        tax = self.pick(["15", "15", "7.25", "0"])
        return (
            order_id,
            self.maybe(order_date),
            self.maybe(self.key(30)),
            self.money(),
            tax,
            self.money(),
            status,
        )

    def line(self) -> tuple:
        return (
            self.key(130),
            self.key(24),
            self.money(),
            self.pick([1, 1, 1, 2, 3, 0, -1]),
        )

    def product(self, prod_id: int) -> tuple:
        edition = self.pick(["Basic", "Ex-rental", "ex-rental"])
        return prod_id, self.maybe(self.key(60)), self.money(), edition

    def stock(self, prod_id: int) -> tuple:
        stockout_ts = self.maybe(timestamp_at_minute(self.randrange(-20, 120)), 0.7)
        return (
            prod_id,
            self.pick([-1, 0, 1, 2, 3, 4, 6, 9, 15, 40]),
            self.pick([0, 2**31 - 1]),
            stockout_ts,
        )

    def movie(self, movie_id: int) -> tuple:
        title = " ".join(self.sample(WORDS, self.randrange(3))) + self.choice(SUFFIXES)
        return (
            movie_id,
            self.maybe(title),
            self.pick(YEARS),
            self.maybe(self.catalogue(), 0.3),
        )

    def catalogue(self) -> str:
        def make_entry() -> dict:
            fields = {
                "id": self.randrange(5),
                "titulo": self.mostly(self.choice(WORDS), [7, "", "7"]),
                "precio": self.mostly(1299, ["1299", 12.5, -1]),
                "anno": 1998,
                "categoria": self.mostly(
                    ["Drama", "Drama"], [[], [None], [1], "Drama"]
                ),
                "actores": self.mostly(
                    [{"nombre": self.pick(NAMES), "personaje": "Self", "foto": 3}] * 2,
                    [[], [None], [{"nombre": {"first": "Ana"}}], [{}]],
                ),
                "discos": [2],
            }
            return {
                name: value for name, value in fields.items() if self.random() < 0.9
            }

        text = json.dumps(
            {"peliculas": [make_entry() for _ in range(self.randrange(3))]}, indent=1
        )
        return self.mostly(
            text, [text[:-3], text + " x", text + text, f"[{text}]", "", "{}"]
        )

    def credit(self) -> tuple:
        kind = self.choice(["actor", "actor", "actor", "director", "writer"])
        return self.key(60), self.key(20), kind, self.pick(["Self", "self", "Guard"])

    def attribute(self) -> tuple:
        kind = self.choice(
            ["genre", "genre", "genre", "country", "language", "keyword"]
        )
        value = self.choice(
            GENRES if kind == "genre" else ["UK", "UK", "UK", "uk", "Drama"]
        )
        return self.key(60), kind, value, self.pick(["", "dubbed"])

    def request(self) -> dict:
        kind = self.choice(
            ["add", "add", "add", "set", "set", "search", "login", "checkout"]
        )
        return {
            "session_id": self.key(25),
            "kind": kind,
            "customerid": self.maybe(
                self.key(32), 0.5 if kind in ("add", "set") else 0.1
            ),
            "prod_id": self.maybe(self.key(self.choice([4, 24]))),
            "quantity": self.pick([-1, 0, 0, 1, 2, 5, 99]),
            "pay_method": self.pick(["use_points", "use_money", "USE_POINTS"]),
            "search_text": self.pick(SEARCHES),
            "genres": self.pick(GENRE_LISTS),
        }

    def account_event(self) -> dict:
        kind = self.choice(["signup", "profile", "top_up", "promo"] * 6 + ["close"])
        return self.form() | {
            "kind": kind,
            "customerid": None if kind == "signup" else self.maybe(self.key(34)),
            "confirmation": self.mostly("made-up", ["Made-up"]),
            "balance": self.pick([0, -3, 700]),
            "loyalty": self.pick([0, 40]),
            "amount": self.pick([-30, 50, 900, 3 * 10**9]),
            "promo": self.pick([0, 10, 33, -5, 120]),
        }

    def order_change(self) -> dict:
        return {
            "kind": self.choice(["insert", "update", "delete", "status"]),
            "orderid": self.key(130),
            "prod_id": self.maybe(self.key(24)),
            "old_price": self.money(),
            "new_price": self.money(),
            "new_quantity": self.pick([0, 1, 3, 50]),
            "new_status": self.pick(["Paid", "Shipped", ""]),
        }
