"""Replay storefront events in time order, with the same result as sequential processing.

Customers affect each other only through stock. All customers are therefore replayed in parallel
against an estimate of when stock ran low, and those whose estimate conflicts with the resulting
sales are replayed again. Each decision depends only on earlier sales, so every iteration finalizes
a longer prefix of the timeline, and an iteration with no conflicts gives the exact history.

``timeline`` orders events and splits them into periods, and ``period`` replays one period.
``funds`` and ``edits`` compact the events between a customer's checkouts. ``till`` holds the rules
for customers who check out, ``stock`` propagates stock updates between them, and ``browsing``
replays all other customers without a till. ``booking`` converts the results into table changes.
"""
