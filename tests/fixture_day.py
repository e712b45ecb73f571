"""A hand-sized day of raw envelopes (made up for the tests), with its expected outcome.

Day 1 has a repeated and a null customer, a null product id, an order
without shipment (O3), a line of an unknown product (P9), a line of an
unknown order (O9), a destination with a null state and an order returned
twice. Day 2 renames P1, drops C2 at the source, adds line 6 to O2 and
has an empty returns table.
"""

from __future__ import annotations

import json
import os

DAY1 = {
    "customers": [
        {"Customer ID": "C1", "Customer Name": "Ana", "Segment": "Consumer"},
        {"Customer ID": "C2", "Customer Name": "Bo", "Segment": "Corporate"},
        {"Customer ID": "C2", "Customer Name": "Bo", "Segment": "Corporate"},
        {"Customer ID": None, "Customer Name": "Unknown", "Segment": "Consumer"},
    ],
    "products": [
        {"Product ID": "P1", "Product Name": "Desk", "Category": "Furniture", "Sub-Category": "Tables"},
        {"Product ID": "P2", "Product Name": "Pen", "Category": "Office", "Sub-Category": "Art"},
        {"Product ID": None, "Product Name": "Loose", "Category": "Office", "Sub-Category": "Art"},
    ],
    "orders": [
        {"Order ID": "O1", "Customer ID": "C1", "Order Date": "2024-03-01", "Order Priority": "High", "Market": "EU"},
        {"Order ID": "O2", "Customer ID": "C2", "Order Date": "2024-03-02", "Order Priority": "Low", "Market": "APAC"},
        {"Order ID": "O3", "Customer ID": "C1", "Order Date": "2024-03-03", "Order Priority": "Medium", "Market": "EU"},
    ],
    "shipping": [
        {"Order ID": "O1", "City": "Lyon", "State": "Rhône", "Country": "France", "Region": "Central",
         "Ship Mode": "Air", "Ship Date": "2024-03-03", "Shipping Cost": 12.5},
        {"Order ID": "O2", "City": "Singapore", "State": None, "Country": "Singapore", "Region": "Southeast",
         "Ship Mode": "Sea", "Ship Date": "2024-03-04", "Shipping Cost": "4.0"},
    ],
    "order_details": [
        {"Row ID": 1, "Order ID": "O1", "Product ID": "P1", "Sales": 200.0, "Quantity": 1, "Discount": 0.0, "Profit": 40.0},
        {"Row ID": 2, "Order ID": "O1", "Product ID": "P9", "Sales": 10.0, "Quantity": 5, "Discount": 0.2, "Profit": -1.0},
        {"Row ID": 3, "Order ID": "O2", "Product ID": "P2", "Sales": 6.0, "Quantity": 3, "Discount": 0.0, "Profit": 2.0},
        {"Row ID": 4, "Order ID": "O3", "Product ID": "P1", "Sales": 200.0, "Quantity": 1, "Discount": 0.0, "Profit": 40.0},
        {"Row ID": 5, "Order ID": "O9", "Product ID": "P2", "Sales": 2.0, "Quantity": 1, "Discount": 0.0, "Profit": 0.5},
    ],
    "returned": [{"Order ID": "O1"}, {"Order ID": "O1"}],
}


def day2() -> dict:
    d = json.loads(json.dumps(DAY1))
    d["products"][0]["Product Name"] = "Standing Desk"
    d["customers"] = [c for c in d["customers"] if c["Customer ID"] != "C2"]
    d["order_details"].append(
        {"Row ID": 6, "Order ID": "O2", "Product ID": "P1", "Sales": 150.0, "Quantity": 1, "Discount": 0.1, "Profit": 9.0}
    )
    d["returned"] = []
    return d


def write_day(root: str, day: str, tables: dict, run: str = "061500") -> None:
    """Write one envelope file per entity at the landing layout's path for ``day``."""
    y, m, d = day.split("-")
    for entity, records in tables.items():
        folder = os.path.join(root, "raw_data", entity, f"year={y}", f"month={m}", f"day={d}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{entity}_{run}_00000000.json"), "w", encoding="utf-8") as out:
            json.dump({"data": records}, out)
