"""Small edge-case tables: nulls, ties, duplicates, boundary values, and a hot key.

All data is synthetic, and the malformed text is intentional.
"""

import csv
import io
import math
import random
from datetime import date, timedelta

from deedbook.schema import RAW_SCHEMA
from deedbook.sources.tables import DELIVERIES, FEED, LEDGER, RAW, VIEWS
from tests.support import make_quarter_columns, sale, utc, write_parquet

HEADER = ",".join(name.title() for name in RAW_SCHEMA.names)

_COMMENTS = [
    "",
    " ",
    "ok",
    "NA",
    "No Comment",
    '"',
    'Said "maybe", then left.',
    "two\nlines\n\n",
    "\nstarts on line two",
    "tower\\b\\",
    "#2 in line",
    "  padded  ",
    "ಮನೆ 🏠",
    'a long, "long" story ' * 2000,
]
_RAW_VALUES = {
    "micro_market": [
        None,
        "",
        " \t",
        "north",
        "NORTH",
        "\xa0North ",
        "d'arcy-on-7th",
        "ÉVORA",
        "ನಗರ",
        "x" * 120,
    ],
    "project_name": [None, "", "Grove", "grove ", "Groves", "Crest, Phase II"],
    "developer_name": [
        None,
        "",
        "acme",
        "ACME\t",
        "q&z b2k",
        "O'NEIL, LTD.",
        "nan",
        "Zed",
        "Éa",
        "Bo",
    ],
    "unit_size_sqft": [
        None,
        math.nan,
        0.0,
        -800.0,
        0.4,
        1500.5,
        2001.5,
        2400.0,
        3000.0,
    ],
    "configuration": [
        None,
        " ",
        "3 bhk",
        "3BHK\xa0",
        "5bhk",
        "5BHK+",
        "5BHK++",
        "3.5 BHK",
        "Plot",
    ],
    "ticket_price_cr": [
        *[None, "", "inf", "NAN", "4d", "Rs 6", "1e999", "2_000", "8.15Crore", "٣"],
        *[
            "0",
            "-4",
            ".75",
            "6.",
            "2e1",
            "4.99995",
            "9.99996",
            "15",
            "1.00005",
            "1.00015",
            "3e9",
        ],
        *["₹8.15 Cr", " ₹1,040.5 cr ", "7.5\xa0CR", "1cr2"],
    ],
    "transaction_type": [None, "primary", " PRIMARY\xa0", "Secondary", "cancelled"],
    "buyer_type": [None, "HNI", "startup  founder", "family office"],
    "purchase_quarter": [
        *[
            None,
            "2023-02-30",
            "2024-1-5",
            "2024-03-31 10:00:00",
            " 2024-03-31",
            "2024-03-31\n",
            "Q1-2024",
        ],
        *[
            "2023-03-31",
            "2024-02-29",
            "2024-12-31",
            "2025-01-01",
            "2025-03-31",
            "1582-10-10",
        ],
    ],
    "connectivity_score": [None, math.nan, 0.0, 7.125],
    "amenity_score": [None, math.nan, -1.0, 4.99995, 5.0, 7.99994, 7.99996, 8.0, 11.5],
    "possession_status": [None, "launch", "ready-to-move", "Ready to Move"],
    "sales_channel": [None, "NRI Desk", "broker ", "auction"],
    "nri_buyer": [None, "Yes", "YES", " yes", "Y", "no"],
    "locality_infra_score": [None, math.nan, 1e-7, 9.0],
    "avg_traffic_time_min": [None, -5, 45],
    "buyer_comments": [None, *_COMMENTS],
}
_CLEANED_VALUES = {
    "micro_market": [
        None,
        "",
        "North",
        "North ",
        "north",
        "Évora",
        "ನಗರ",
        "🏠" * 100,
        "～",
        "x" * 101,
    ],
    "project_name": [None, "", " ", "Grove", "grove ", "Groves", "Graves", "Crest"],
    "builder": ["", "Nan", "Acme", "Q&Z", "O'Neil, Ltd.", "Éa", "Zed", "Bo"],
    "unit_size_sqft": [None, 0.0, -800.0, 1500.0, 2000.0, 3000.0],
    "configuration": [None, "", "3BHK", "4BHK", "5BHK+", "4BHKWITHPRIVATEROOFTERRACE"],
    "ticket_price_cr": [None, 0, -6.005, 4.9999, 5, 6, 6.005, 10, 15.125, 999999.9999],
    "booking_status": ["Primary", "PRIMARY", "Secondary", "Cancelled", "Nan"],
    "buyer_type": ["Hni", "Nri", "Family Office", "Nan"],
    "connectivity_score": [None, 2.0, 7.125, 9.5],
    "amenity_score": [None, -0.05, 0, 5, 7.25, 7.9999, 8, 10, 99.9999],
    "possession_status": [
        "Launch",
        "Under Construction",
        "Ready To Move",
        "Ready-To-Move",
        "Nan",
    ],
    "sales_channel": ["Broker", "Nri Desk", "Auction", "Nan"],
    "nri_buyer": [None, "Yes", " yes", "no"],
    "locality_infra_score": [None, 4.0, 6.5, 9.0],
    "avg_traffic_time_min": [None, 10, 45, 90],
    "buyer_comments": _COMMENTS,
    "price_per_sqft_l": [
        None,
        0,
        -0.4,
        0.25,
        0.2999,
        0.3,
        0.3,
        0.3,
        0.3001,
        0.3002,
        0.5,
        45,
    ],
    "booking_flag": [0, 1],
    "nri_buyer_flag": [0, 1],
    "amenity_tier": ["Basic", "Standard", "Premium"],
    "price_segment": ["Affordable (<5Cr)", "Premium (5-10Cr)"],
}
_UNDATED = {
    "purchase_quarter": None,
    "year": None,
    "quarter_number": None,
    "quarter_label": "Q<NA>-<NA>",
}
_CALENDAR_VALUES = [
    *(
        make_quarter_columns(*quarter)
        for quarter in [(2022, 4), (2023, 1), (2024, 1), (2024, 4), (2025, 1)]
    ),
    _UNDATED,
    make_quarter_columns(2024, 1) | {"purchase_quarter": date(2025, 1, 1)},
    make_quarter_columns(2023, 1) | {"quarter_label": ""},
    make_quarter_columns(2023, 1) | {"quarter_label": "ತ್ರೈಮಾಸಿಕ / first of 2023"},
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    tables = {
        RAW: _add_duplicates(
            rng, [*_generate_records(rng, 300), *_generate_unimputable_records(rng)]
        ),
        LEDGER: _add_duplicates(rng, _generate_sales(rng, 400)),
        FEED: _add_duplicates(rng, _generate_events(rng, 300)),
        DELIVERIES: _generate_deliveries(rng),
        VIEWS: _generate_views(rng, 40),
    }
    for table, rows in tables.items():
        write_parquet(table.path(data_dir), table.schema, rows)
    return str(data_dir)


def write_empty_tables(data_dir):
    for table in (RAW, LEDGER, FEED, DELIVERIES):
        write_parquet(table.path(data_dir), table.schema, [])
    write_parquet(
        VIEWS.path(data_dir), VIEWS.schema, _generate_views(random.Random(0), 3)
    )
    return str(data_dir)


def csv_text(records, line_terminator="\n", quoting=csv.QUOTE_MINIMAL, missing=""):
    """Serialize raw records as CSV text with a valid header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(HEADER.split(","))
    writer.writerows(
        [missing if row[name] is None else row[name] for name in RAW_SCHEMA.names]
        for row in records
    )
    return buffer.getvalue()


def _sample_column_values(rng, values_by_column):
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_skewed_id(rng):
    edge_case_ids = ["p1", " P1", "", "#1", "P" * 21]
    return rng.choices(
        ["HOT", f"P{rng.randrange(600)}", rng.choice(edge_case_ids)], [0.33, 0.65, 0.02]
    )[0]


def _add_duplicates(rng, rows):
    rows = [*rows, *rng.choices(rows, k=30)]
    rng.shuffle(rows)
    return rows


def _generate_records(rng, count):
    return [
        {
            "property_id": _generate_skewed_id(rng),
            **_sample_column_values(rng, _RAW_VALUES),
        }
        for _ in range(count)
    ]


def _generate_unimputable_records(rng):
    """Generate records whose groups have no non-null values to impute from."""
    null_values = dict.fromkeys(("ticket_price_cr", "unit_size_sqft", "amenity_score"))
    return [
        row | null_values | {"micro_market": "void", "configuration": "shed"}
        for row in _generate_records(rng, 2)
    ]


def _generate_sales(rng, count):
    rows = [
        _sample_column_values(rng, _CLEANED_VALUES) | rng.choice(_CALENDAR_VALUES)
        for _ in range(count)
    ]
    null_values = {
        "ticket_price_cr": None,
        "price_per_sqft_l": None,
        "amenity_score": None,
    }
    rows += [
        row
        | null_values
        | {"builder": "Idle", "micro_market": "Void", "buyer_type": "Cxo"}
        for row in rows[:3]
    ]
    return [sale(project_id=_generate_skewed_id(rng), **row) for row in rows]


def _generate_events(rng, count):
    timestamps = [
        utc(1, 1),
        utc(1, 31, 23, 59, 59),
        utc(2, 1),
        utc(3, 9, 5),
        utc(3, 31, 23),
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (-60, 0, 86_400, 86_401, 20 * 86_400)
    ]
    events = []
    for event_id, row in enumerate(_generate_records(rng, count)):
        event_time = rng.choice(timestamps)
        time_columns = {
            "recorded_at": event_time if rng.random() < 0.8 else None,
            "received_at": event_time + rng.choice(delays),
        }
        events.append({"event_id": event_id, **time_columns, **row})
    return events


def _generate_deliveries(rng):
    valid_csv = csv_text(_generate_records(rng, 40))
    edge_case_lines = [
        "SHORT,north",
        " ",
        '""',
        "LONG" + "," * 18,
        'LONGER,"a,b"' + ",x" * 17,
        "WORDS,,,,large",
        "BLANK,,,, ",
        "HUGE,,,,1e999",
        "PADDED,,,,\xa0+1.5e3 " + "," * 12 + " -7 ",
        "FRACTION" + "," * 16 + "12.0",
        "OVERFLOW" + "," * 16 + "2147483648",
        "NA,,,,4d",
        'INCHES,5" pipe,"N/A", NA',
        "#2,back\\,slash\\",
    ]
    file_contents = [
        valid_csv,
        valid_csv,
        valid_csv,
        "\N{BYTE ORDER MARK}"
        + csv_text(_generate_records(rng, 40), "\r\n", csv.QUOTE_ALL, "<NA>"),
        "\N{BYTE ORDER MARK}\r\n\n"
        + csv_text(_generate_records(rng, 40), missing="NULL").rstrip("\n"),
        "\r\n\n".join([HEADER.upper(), *edge_case_lines]),
        HEADER,
        HEADER,
        HEADER + ",Extra\nP1,north",
        HEADER + ",Extra\nP1,north",
        " " + valid_csv,
        valid_csv.replace("Micro_Market,", ""),
        None,
        "",
        "\N{BYTE ORDER MARK}\n\r\n",
    ]
    timestamps = [utc(1, 31, 23, 59, 59), utc(2, 1), utc(3, 5)]
    return [
        {
            "file_id": file_id,
            "file_name": f"office{file_id % 4}.csv",
            "delivered_at": rng.choice(timestamps),
            "csv_text": text,
        }
        for file_id, text in enumerate(file_contents)
    ]


def _generate_views(rng, count):
    def sample_filter_values(values):
        return rng.choice(
            [None, [], [], rng.choices([*values, None, "ACME"], k=rng.randint(1, 6))]
        )

    return [
        {
            "view_id": view_id,
            "builders": sample_filter_values([*_CLEANED_VALUES["builder"], "Idle"]),
            "markets": sample_filter_values(_CLEANED_VALUES["micro_market"]),
            "quarters": sample_filter_values(
                quarter["quarter_label"] for quarter in _CALENDAR_VALUES
            ),
            "configurations": sample_filter_values(_CLEANED_VALUES["configuration"]),
        }
        for view_id in range(count)
    ]
