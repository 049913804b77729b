"""Builders of small feed tables for tests (all values made up)."""

import datetime as dt

from palletrec.sources import tables

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def legacy_table(spark, rows, extract_id=1):
    """rows: (ship_location, bill_of_lading, order_number, pallets, ship_date);
    two non-data rows are put on top as every extract has them."""
    data = [(extract_id, 1, "Loc", "BOL #", "Order", "Loc/BOL", None, "Date"),
            (extract_id, 2, "---", "-----", "-----", None, None, "----")]
    for i, (loc, bill, order, pallets, date) in enumerate(rows):
        data.append((extract_id, i + 3, loc, bill, order, None, pallets, date))
    return spark.createDataFrame(data, tables.LEGACY_EXTRACT)


def erp_table(spark, rows, extract_id=2):
    """rows: (branch_plant, order_number, customer_po_number, number_of_pallets,
    actual_ship_date, receipt_date); title and heading rows are put on top."""
    data = [(extract_id, 1, "Pallet Report") + (None,) * 10,
            (extract_id, 2, "Run 2024-02-20") + (None,) * 10,
            (extract_id, 3) + (None,) * 11,
            (extract_id, 4, "Branch/Plant", "Legacy Order #", "Order Number", "BOL Number",
             "Customer PO #", "Pallet Type", "UOM", "Number", "Number of Pallets",
             "Actual Ship Date", "Receipt Date")]
    for i, (bp, order, po, n, ship, receipt) in enumerate(rows):
        data.append((extract_id, i + 5, bp, None, order, None, po, "POOL", "EA", "1", n, ship,
                     receipt))
    return spark.createDataFrame(data, tables.ERP_EXTRACT)


def pool_table(spark, rows, source_file="INV.csv", landed_at=T0):
    """rows: (sender_name, receiver_name, quantity, reference2, reference3)."""
    data = []
    for i, (sender, receiver, qty, ref2, ref3) in enumerate(rows):
        values = {c: None for c in tables.INVOICE_COLUMNS}
        values.update(umi=f"2009{i:010d}", product_code="05010", sender_global_id="1",
                      sender_name=sender, receiver_global_id="2", receiver_name=receiver,
                      quantity=qty, reference2=ref2, reference3=ref3,
                      movement_date="01.03.2024", transaction_type="Transfer Out")
        data.append(tuple(values[c] for c in tables.INVOICE_COLUMNS)
                    + (source_file, 16 + i, landed_at))
    return spark.createDataFrame(data, tables.POOL_MOVEMENTS)


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


HEADINGS = ("UMI,Product Code,Sender Global Id,Sender External Code,Sender Name,Sender Town,"
            "Sender Country,Receiver Global Id,Receiver External Code,Receiver Name,"
            "Receiver Town,Receiver Country,Quantity,Transaction Status,Reason Code,"
            "Reason Description,Reference1,Reference2,Reference3,Date of Notification,"
            "Movement Date,Pricing Date,Transaction Type,Corr/Rev")


def invoice_lines(movements, crlf=False, without_corr_rev=False, trailing_blank=False,
                  opening=100, closing=90):
    """The lines of one made-up invoice file.  ``movements`` are tuples
    (umi, sender_field, receiver, quantity, reference2, reference3, type);
    ``sender_field`` is written as given, so it may carry quotes."""
    heading = HEADINGS
    if without_corr_rev:
        heading = heading.rsplit(",", 1)[0]
    named = heading.count(",") + 1
    pad = "," * (38 - named)
    lines = ["Customer Name,Plant A", "Address,1 Road,Town", "Contact,",
             "GLID (Payer) / GLID (Sold To),1,1", "Invoice Number,5000000001",
             "Invoice Date,02.03.2024", "Invoice Period - From/To,25.02.2024,02.03.2024",
             "Period Days,7", ",", "",
             "Product Name,Product Code,Paying Opening Balance,Paying Closing Balance,Product Days,,,,",
             f"48x40 Pool Pallets,05010,{opening},{closing},700.,,,,", "", "",
             heading + pad]
    for umi, sender, receiver, qty, ref2, ref3, kind in movements:
        fields = [umi, "05010", "1", "1", sender, "Town", "US", "2", "2", receiver, "Town2",
                  "US", qty, "C", "", "", "123", ref2, ref3, "01.03.2024", "01.03.2024",
                  "01.03.2024", kind]
        if not without_corr_rev:
            fields.append("")
        lines.append(",".join(fields) + pad)
    if trailing_blank:
        lines.append("")
    if crlf:
        lines = [line + "\r" for line in lines]
    return lines


def invoice_text_rows(file_name, arrived_at, lines):
    return [(file_name, i + 1, line, arrived_at) for i, line in enumerate(lines)]
