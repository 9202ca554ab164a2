"""Pure Python reference implementation that processes events sequentially to verify the replay."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5
from itertools import count

from cinetill.sources.store import Snapshot


def cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


class SerialShop:
    def __init__(self, snapshot: Snapshot):
        def collect_rows(table_name):
            return [row.asDict() for row in snapshot[table_name].collect()]

        self.customers = {
            row["customerid"]: row | {"promo": None}
            for row in collect_rows("customers")
        }
        self.orders = {row["orderid"]: row for row in collect_rows("shop_orders")}
        self.inventory = {row["prod_id"]: row for row in collect_rows("inventory")}
        self.prices = {row["prod_id"]: row["price"] for row in collect_rows("products")}
        self.lines = defaultdict(list)
        self.carts = defaultdict(list)
        for line in collect_rows("orderdetail"):
            self.lines[line["orderid"]].append(line)
        for _, order in sorted(self.orders.items()):
            if order["status"] is None:
                self.carts[order["customerid"]].append(order)
        self.order_ids = count(max([*self.orders, *self.lines], default=0) + 1)
        self.guests = defaultdict(dict)
        self.signed_in = set()
        self.payments = 0
        self.edit_outcomes = {}
        event_tables = ("account_events", "store_requests")
        self.events = {
            (e["ts"], name, e["event_id"]): e
            for name in event_tables
            for e in collect_rows(name)
        }

    def run(self) -> "SerialShop":
        for _, event in sorted(self.events.items()):
            kind = event["kind"]
            customer = self.customers.get(event["customerid"])
            if kind == "signup":
                self.sign_up(event)
            elif event["customerid"] is None:
                if kind in ("add", "set"):
                    self.guest_edit(event)
            elif kind in ("add", "set"):
                self.edit_outcomes[event["event_id"]] = self.edit(event)
            elif kind == "login":
                self.log_in(event)
            elif customer and kind == "top_up":
                customer["balance"] += max(event["amount"] or 0, 0)
            elif customer and kind == "promo":
                self.promote(customer, event["promo"] or 0)
            elif customer and kind == "checkout":
                self.check_out(customer, event)
        return self

    def sign_up(self, form):
        patterns = {
            "username": r"[a-zA-Z0-9]{6,}",
            "email": r"\w+@\w+\.[a-z]+",
            "address1": r".{1,50}",
            "creditcard": r"\d{16}",
            "password": r"(?s:.*)",
        }
        if (
            all(
                form[field] is not None and re.fullmatch(pattern, form[field], re.ASCII)
                for field, pattern in patterns.items()
            )
            and form["password"] == form["confirmation"]
            and all(c["username"] != form["username"] for c in self.customers.values())
        ):
            customer_id = max(self.customers, default=0) + 1
            initial_balance = (
                int(md5(f"0:{form['event_id']}".encode()).hexdigest()[:15], 16)
                % 101
                * 100
            )
            account = {
                "customerid": customer_id,
                "balance": initial_balance,
                "loyalty": 0,
            }
            self.customers[customer_id] = {
                field: form[field] for field in patterns
            } | account
            self.open_cart(customer_id, form["ts"])

    def open_cart(self, customer_id, ts):
        order_id = next(self.order_ids)
        zero = Decimal("0.00")
        amounts = {"netamount": zero, "tax": Decimal("15.00"), "totalamount": zero}
        self.orders[order_id] = {
            "orderid": order_id,
            "orderdate": ts.date(),
            "customerid": customer_id,
        } | amounts
        self.carts[customer_id].append(self.orders[order_id])

    def guest_edit(self, event):
        prod_id = event["prod_id"]
        cart = self.guests[event["session_id"]]
        stockout_ts = self.inventory.get(prod_id, {}).get("empty_date")
        if stockout_ts and stockout_ts <= event["ts"]:
            return
        if event["kind"] == "add":
            cart[prod_id] = cart.get(prod_id, 0) + 1
        elif event["quantity"] is not None:
            cart[prod_id] = max(event["quantity"], 0)

    def log_in(self, event):
        if event["session_id"] not in self.signed_in:
            self.signed_in.add(event["session_id"])
            for prod_id, quantity in self.guests[event["session_id"]].items():
                if quantity and self.carts[event["customerid"]]:
                    self.write_line(
                        self.carts[event["customerid"]][0], prod_id, quantity
                    )

    def edit(self, event):
        carts = self.carts[event["customerid"]]
        prod_id = event["prod_id"]
        if not carts or prod_id not in self.prices:
            return "unknown_product" if carts else "no_cart"
        current_quantity = self.quantities(carts[0]).get(prod_id, 0)
        quantity = current_quantity + 1 if event["kind"] == "add" else event["quantity"]
        if event["kind"] == "set" and (
            not current_quantity or quantity is None or quantity < 0
        ):
            return "ignored"
        self.write_line(carts[0], prod_id, quantity)
        return "no_stock" if self.short(prod_id, quantity) else "applied"

    def quantities(self, cart):
        quantity_by_product = defaultdict(int)
        for line in self.lines[cart["orderid"]]:
            if (line["quantity"] or 0) > 0:
                quantity_by_product[line["prod_id"]] += line["quantity"]
        return quantity_by_product

    def short(self, prod_id, quantity):
        stock = self.inventory.get(prod_id, {}).get("stock")
        return stock is not None and quantity > max(stock, 0)

    def write_line(self, cart, prod_id, quantity):
        if prod_id in self.prices and not self.short(prod_id, quantity):
            order_id = cart["orderid"]
            price = self.prices[prod_id]
            self.lines[order_id] = [
                line for line in self.lines[order_id] if line["prod_id"] != prod_id
            ]
            if quantity:
                line = {"orderid": order_id, "prod_id": prod_id, "quantity": quantity}
                self.lines[order_id].append(
                    line | {"price": None if price is None else price * quantity}
                )
            self.retotal(cart)

    def retotal(self, cart):
        lines = self.lines[cart["orderid"]]
        prices = [line["price"] for line in lines if line["price"] is not None]
        net = cart["netamount"] = (
            sum(prices, Decimal("0.00")) if prices or not lines else None
        )
        has_net_and_tax = net is not None and cart["tax"] is not None
        cart["totalamount"] = (
            cents(net * (1 + cart["tax"] / 100)) if has_net_and_tax else None
        )

    def promote(self, customer, promo):
        customer["promo"] = promo
        for cart in self.carts[customer["customerid"]]:
            for line in self.lines[cart["orderid"]]:
                if line["prod_id"] in self.prices:
                    price = self.prices[line["prod_id"]]
                    quantity = line["quantity"]
                    can_reprice = price is not None and quantity is not None
                    line["price"] = (
                        cents(price * quantity * (100 - promo) / 100)
                        if can_reprice
                        else None
                    )
                self.retotal(cart)

    def check_out(self, customer, event):
        if not (carts := self.carts[customer["customerid"]]):
            return
        total = carts[0]["totalamount"]
        requested = {
            p: q for p, q in self.quantities(carts[0]).items() if p in self.inventory
        }
        payment_field = "loyalty" if event["pay_method"] == "use_points" else "balance"
        if not requested or total is None or total * 100 > customer[payment_field]:
            return
        if any(
            self.short(prod_id, quantity) for prod_id, quantity in requested.items()
        ):
            return
        for prod_id, quantity in requested.items():
            record = self.inventory[prod_id]
            for field, delta in (("stock", -quantity), ("units_sold", quantity)):
                record[field] = None if record[field] is None else record[field] + delta
            if record["stock"] == 0:
                record["empty_date"] = record["empty_date"] or event["ts"]
        customer[payment_field] -= int(total * 100)
        customer["loyalty"] += math.floor(5 * total + Decimal("0.5"))
        carts.pop(0)["status"] = "Paid"
        self.payments += 1
        self.open_cart(customer["customerid"], event["ts"])
