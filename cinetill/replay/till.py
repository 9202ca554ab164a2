"""A per-customer state machine that applies replay entries to funds and carts in order.

This is the only part of a replay that cannot be expressed as a join: the outcome of a checkout
determines which cart the next edit applies to. All amounts are integer cents.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

from cinetill.functions.money import CART_TAX_PERCENT, LOYALTY_PERCENT

# Output schema of the state machine. ``record`` is one of:
#   step     the ``outcome`` of the event at a ``turn``
#   run      the ``quantity`` before a run of edits, or the ``outcome`` shared by all its edits
#   cart     a new cart, identified by the turn it was ``opened`` at until it has an ``orderid``
#   line     the last ``quantity`` and ``price`` written for a product in a cart
#   payment  a paid cart, with the ``promo`` applied to it
#   sale     the ``quantity`` of an edited product sold in a payment
#   account  the closing ``balance`` and ``loyalty``, and the last ``promo``
_INTEGER_FIELDS = "customerid turn since orderid opened prod_id quantity price balance loyalty promo".split()
RECORD_SCHEMA = pa.schema(
    [
        ("record", pa.string()),
        ("outcome", pa.string()),
        *((name, pa.int64()) for name in _INTEGER_FIELDS),
    ]
)

# Sentinel key for the current line prices in a cart's per-promotion totals.
_CURRENT = "current"

# An edited product is keyed by its id; a cart's unedited lines share the key ("rest", orderid).
ItemKey = int | tuple[str, int]


class ReplayEntry(NamedTuple):
    """A state machine input: an event, a run of "edits" or a state entry, depending on ``kind``.

    State entries are an "account", a "cart" and its "saved" items, all at turn 0, and the "stock"
    of an item as of a given turn. ``amount`` is the corresponding balance, total, price or top-up,
    and ``tax`` is in basis points.
    """

    customerid: int
    turn: int
    kind: str
    orderid: int | None
    prod_id: int | None
    quantity: int | None
    amount: int | None
    loyalty: int | None
    tax: int | None
    promo: int | None
    discounted: Sequence[tuple[int, int]] | None
    listed: bool | None
    use_points: bool | None
    since: int | None
    reset_to: int | None
    adds_before: int | None
    adds_after: int | None
    enters: bool | None


class CartLine(NamedTuple):
    """A cart line with its price as of the ``turn`` it was written.

    Saved lines include their price under each promotion; lines written in a replay use list price.
    """

    quantity: int
    price: int | None
    discounted: dict[int, int] | None
    turn: int = 0


class Cart:
    """Cart lines with running totals per promotion, so edits and promotions avoid a full scan."""

    def __init__(
        self,
        name: dict,
        tax: int | None = CART_TAX_PERCENT * 100,
        total: int | None = 0,
    ):
        self.name, self.tax, self.total = name, tax, total
        self.lines: dict[ItemKey, CartLine] = {}
        self.written: set[int] = set()
        self.promo: int | None = None
        self.promo_turn = 0
        # Per promotion, the sum and count of the saved lines' non-null prices.
        self.cents = defaultdict(int)
        self.priced = defaultdict(int)
        # The same for lines at list price. Discount rounding depends only on the price modulo 100,
        # so lines are bucketed by that remainder and edit cost is independent of the promotion count.
        self.list_hundreds = 0
        self.list_odd_cents = defaultdict(int)
        self.list_priced = 0

    def price_of(self, line: CartLine) -> int | None:
        if line.turn >= self.promo_turn:
            return line.price
        if line.discounted is not None:
            return line.discounted.get(self.promo)
        return (
            None
            if line.price is None
            else _divide_half_up(line.price * (100 - self.promo), 100)
        )

    def put(self, item_key: ItemKey, line: CartLine | None) -> None:
        """Upsert an item's line, or remove it if ``line`` is None."""
        if previous_line := self.lines.pop(item_key, None):
            self._count(previous_line, -1)
        if line:
            self._count(line, 1)
            self.lines[item_key] = line

    def _count(self, line: CartLine, sign: int) -> None:
        for promo, price in (
            (_CURRENT, self.price_of(line)),
            *(line.discounted or {}).items(),
        ):
            self.cents[promo] += sign * (price or 0)
            self.priced[promo] += sign * (price is not None)
        if line.discounted is None and line.price is not None:
            hundreds, remainder = divmod(abs(line.price), 100)
            multiplier = sign if line.price >= 0 else -sign
            self.list_hundreds += multiplier * hundreds
            self.list_odd_cents[remainder] += multiplier
            self.list_priced += sign

    def promote(self, promo: int | None, turn: int) -> None:
        if promo is not None and self.lines:
            self.promo, self.promo_turn, percent_payable = promo, turn, 100 - promo
            remainder_total = sum(
                n * _divide_half_up(cents * percent_payable, 100)
                for cents, n in self.list_odd_cents.items()
            )
            self.cents[_CURRENT] = (
                self.cents[promo]
                + self.list_hundreds * percent_payable
                + remainder_total
            )
            self.priced[_CURRENT] = self.priced[promo] + self.list_priced
            self.retotal()

    def retotal(self) -> None:
        is_total_known = self.tax is not None and (
            self.priced[_CURRENT] or not self.lines
        )
        net = self.cents[_CURRENT]
        self.total = (
            _divide_half_up(net * (10_000 + self.tax), 10_000)
            if is_total_known
            else None
        )

    def written_lines(self) -> Iterator[dict]:
        for prod_id in self.written:
            line = self.lines.get(prod_id, CartLine(0, None, {}))
            values = {
                "prod_id": prod_id,
                "quantity": line.quantity,
                "price": self.price_of(line),
            }
            yield {"record": "line", **self.name, **values}


class CustomerStateMachine:
    """Tracks one customer's funds, cart queue and view of stock levels.

    Each entry is dispatched to the method named after its kind; event handlers return the outcome.
    """

    def __init__(self):
        # Funds are None while the customer id has no account.
        self.balance = self.loyalty = self.last_promo = None
        self.carts: deque[Cart] = deque()
        self.stock_left: dict[ItemKey, int | None] = {}
        self.records: list[dict] = []

    def run(self, entries: Iterable[ReplayEntry]) -> Iterator[dict]:
        """Yield the records for each entry, then the final state of the active cart and account."""
        for entry in entries:
            if outcome := getattr(self, entry.kind)(entry):
                yield {"record": "step", "turn": entry.turn, "outcome": outcome}
            yield from self.records
            self.records.clear()
        if self.carts:
            yield from self.carts[0].written_lines()
        if self.balance is not None:
            funds = {"balance": self.balance, "loyalty": self.loyalty}
            yield {"record": "account", "promo": self.last_promo, **funds}

    def account(self, entry: ReplayEntry) -> None:
        self.balance, self.loyalty = entry.amount, entry.loyalty

    def cart(self, entry: ReplayEntry) -> None:
        self.carts.append(Cart({"orderid": entry.orderid}, entry.tax, entry.amount))

    def saved(self, entry: ReplayEntry) -> None:
        line = CartLine(entry.quantity, entry.amount, dict(entry.discounted))
        self.carts[-1].put(_get_item_key(entry), line)

    def stock(self, entry: ReplayEntry) -> None:
        self.stock_left[_get_item_key(entry)] = entry.quantity

    def signup(self, entry: ReplayEntry) -> str:
        self.balance, self.loyalty = entry.amount, 0
        self._open_cart(entry.turn)
        return "applied"

    def top_up(self, entry: ReplayEntry) -> str:
        if self.balance is None:
            return "unknown_customer"
        self.balance += max(entry.amount or 0, 0)
        return "applied"

    def promo(self, entry: ReplayEntry) -> str:
        if self.balance is None:
            return "unknown_customer"
        self.last_promo = entry.promo
        if self.carts:
            self.carts[0].promote(self.last_promo, entry.turn)
        return "applied"

    def edits(self, run: ReplayEntry) -> None:
        record = {"record": "run", "prod_id": run.prod_id, "since": run.since}
        if not (self.carts and run.listed):
            outcome = "unknown_product" if self.carts else "no_cart"
            self.records.append(record | {"outcome": outcome})
            return
        cart, prod_id = self.carts[0], run.prod_id
        initial_quantity = cart.lines[prod_id].quantity if prod_id in cart.lines else 0
        self.records.append(record | {"quantity": initial_quantity})

        was_reset = run.reset_to is not None
        quantity = self._raised(
            prod_id, run.reset_to if was_reset else initial_quantity, run.adds_before
        )
        if quantity and run.quantity:
            quantity = run.quantity
        quantity = self._raised(prod_id, quantity, run.adds_after)
        if (
            (was_reset or run.quantity or quantity != initial_quantity)
            if initial_quantity
            else run.enters
        ):
            self._write(cart, run, quantity)

    def checkout(self, entry: ReplayEntry) -> str:
        if self.balance is None or not self.carts:
            return "no_cart"
        cart = self.carts[0]
        funds = self.loyalty if entry.use_points else self.balance
        if not any(
            line.quantity and item_key in self.stock_left
            for item_key, line in cart.lines.items()
        ):
            return "empty"
        if cart.total is None or cart.total > funds:
            return "no_funds"
        if any(
            self._short(item_key, line.quantity)
            for item_key, line in cart.lines.items()
        ):
            return "no_stock"
        self._pay(self.carts.popleft(), entry)
        return "paid"

    def _raised(self, prod_id: int, quantity: int, adds: int) -> int:
        stock = self.stock_left.get(prod_id)
        return (
            quantity + adds
            if stock is None
            else max(quantity, min(quantity + adds, stock))
        )

    def _write(self, cart: Cart, run: ReplayEntry, quantity: int) -> None:
        price = None if run.amount is None else run.amount * quantity
        cart.put(
            run.prod_id, CartLine(quantity, price, None, run.turn) if quantity else None
        )
        cart.written.add(run.prod_id)
        cart.retotal()

    def _pay(self, cart: Cart, entry: ReplayEntry) -> None:
        points_redeemed = cart.total if entry.use_points else 0
        self.balance -= cart.total - points_redeemed
        self.loyalty += (cart.total * LOYALTY_PERCENT + 50) // 100 - points_redeemed
        payment = {"turn": entry.turn, **cart.name}
        self.records.append({"record": "payment", "promo": cart.promo, **payment})
        self.records.extend(cart.written_lines())
        self.records.extend(
            {
                "record": "sale",
                "prod_id": item_key,
                "quantity": line.quantity,
                **payment,
            }
            for item_key, line in cart.lines.items()
            if line.quantity and isinstance(item_key, int)
        )
        self._open_cart(entry.turn)
        self.carts[0].promote(self.last_promo, entry.turn)

    def _open_cart(self, turn: int) -> None:
        self.carts.append(Cart({"opened": turn}))
        self.records.append({"record": "cart", "turn": turn, "opened": turn})

    def _short(self, item_key: ItemKey, quantity: int) -> bool:
        stock = self.stock_left.get(item_key)
        return stock is not None and quantity > max(stock, 0)


def run_tills(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each customer's state machine over a partition sorted by customer and turn."""
    entries = (
        ReplayEntry(*values)
        for batch in batches
        for values in batch.to_pandas(integer_object_nulls=True).itertuples(index=False)
    )
    records = (
        {"customerid": customerid, **record}
        for customerid, customer_entries in groupby(entries, attrgetter("customerid"))
        for record in CustomerStateMachine().run(customer_entries)
    )
    for chunk in batched(records, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), RECORD_SCHEMA)


def _get_item_key(entry: ReplayEntry) -> ItemKey:
    return ("rest", entry.orderid) if entry.prod_id is None else entry.prod_id


def _divide_half_up(amount: int, divisor: int) -> int:
    """Divide, rounding halves away from zero."""
    rounded = (2 * abs(amount) + divisor) // (2 * divisor)
    return rounded if amount >= 0 else -rounded
