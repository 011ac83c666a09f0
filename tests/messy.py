"""Generate small source tables with the data quality issues the jobs must handle.

All data, including the malformed lines, is synthetic. Values are sampled from small pools so that keys are
duplicated, differ in case and trailing spaces, and form chains and cycles.
"""

import json
import random
import uuid
from base64 import b64encode
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import USER_ACCOUNT_TYPE, make_guid, make_feed_lines, size_text
from waveplan import schemas

NUM_USERS = 40
TEXTS = [
    "",
    " ",
    "0",
    "False",
    "Sales",
    "sales ",
    "SALES",
    "a|b",
    "<&>",
    "Zoë",
    "x\r\ny",
    "📦",
]
OVERSIZED_TEXTS = ["w" * 65, "📦" * 33, "w" * 129, "w" * 257, "w" * 511, "w" * 1025]
# In the test time zone, the second timestamp falls in a DST gap and the third in a DST overlap.
TIMESTAMPS = [
    datetime(2025, 4, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30, 5, 250000),
    datetime(2025, 6, 1),
]
SIZES = [
    0,
    500_000,
    2_000_000,
    67_108_864,
    1_078_681_037,
    34_568_582_800,
    400 * 2**30,
    10_000 * 2**30,
]
WAVES = [Decimal(text) for text in ("1.00", "2.00", "4.00", "4.00", "4.50", "9.99")]
RECIPIENT_TYPES = [
    "UserMailbox",
    "UserMailbox",
    "USERMAILBOX ",
    "usermailbox",
    "MailUser",
    "SecurityGroup ",
]
RECIPIENT_TYPE_DETAILS = [
    "UserMailbox",
    "UserMailbox",
    "usermailbox ",
    "SharedMailbox",
    "RemoteUserMailbox",
    "REMOTEROOMMAILBOX",
    "",
]
ACCESS_RIGHTS = ["FullAccess", "FullAccess", "SendOnBehalf", "SendAs", "None"]
ORGANIZATIONS = ["EMD", "EMD", "EMD", "emd ", "OL", "ol ", "OP", "o" * 37]


class DirtyDataGenerator(random.Random):
    """Random generator for dirty values and rows."""

    def maybe(self, value, null_probability: float = 0.12):
        return None if self.random() < null_probability else value

    def spelled(self, text: str) -> str:
        return self.choice([text, text, text, text.upper(), text + " "])

    def person(self) -> int:
        return self.randrange(NUM_USERS)

    def some_guid(self, offset: int = 0) -> str:
        return self.spelled(make_guid(offset + self.person()))

    def name(self, template: str) -> str | None:
        return self.maybe(
            self.choice([self.spelled(template.format(self.person()))] * 10 + ["", " "])
        )

    def some(self, make_element) -> list | None:
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.randrange(4))]
        )

    def address(self) -> str:
        domain = self.choice(
            [
                "@mail.example",
                "@Mail.Example ",
                "@sub.mail.example",
                "@a@other.example",
                "",
                "@",
            ]
        )
        return (
            self.choice(["smtp:", "SMTP:", "Smtp:", "x500:"])
            + self.choice(["", "a", "B", "c"])
            + domain
        )

    def size(self) -> str | None:
        unparseable = [
            "Unlimited",
            "1 GB (1.073.741.824 bytes)",
            "(99,999,999,999,999,999,999 bytes)",
            "(, bytes)",
        ]
        return self.maybe(self.choice([*map(size_text, SIZES * 2), *unparseable]))

    def license(self) -> dict:
        def make_service_status() -> dict:
            name = self.maybe(
                self.spelled(self.choice(["MAIL_BASIC", "MAILX", "Chat"]))
            )
            status = self.maybe(self.spelled(self.choice(["Success", "Disabled"])))
            return {
                "service_plan": self.maybe({"service_name": name}),
                "provisioning_status": status,
            }

        sku = self.maybe(self.spelled(self.choice(["t:e1", "t:e3"])))
        return {"account_sku_id": sku, "service_status": self.some(make_service_status)}

    def row(self, table_name: str, **overrides) -> dict:
        """Generate a row, filling columns not in ``overrides`` with random values of their schema type."""
        generators = {
            schemas.TEXT: lambda: self.choice(
                OVERSIZED_TEXTS if self.random() < 0.01 else TEXTS
            ),
            schemas.FLAG: lambda: self.random() < 0.6,
            schemas.NUMBER: lambda: self.choice([0, 7, 120, 5000, -3]),
            schemas.TIME: lambda: self.choice(TIMESTAMPS),
            schemas.BYTES: lambda: self.randbytes(self.choice([16, 16, 15, 0])),
            schemas.LIST: lambda: self.some(lambda: self.choice(TEXTS)),
        }
        fields = [
            field
            for field in schemas.SOURCE_TABLES[table_name]
            if field.name not in overrides
        ]
        return {
            field.name: self.maybe(generators[field.dataType]()) for field in fields
        } | overrides

    def directory_user(self, user_index: int) -> dict:
        return self.row(
            "directory_users",
            object_guid=make_guid(user_index),
            sam_account_type=self.choice([USER_ACCOUNT_TYPE] * 6 + [268435456, None]),
            c=self.choice(["DE"] * 12 + ["", "📦", "📦a"]),
            user_principal_name=self.name("u&{}@x"),
            distinguished_name=self.name("cn={}"),
            canonical_name=self.name("corp/{}"),
            member_of=self.some(lambda: self.name("cn={}")),
            proxy_addresses=self.some(self.address),
            ms_exch_mailbox_guid=self.maybe(
                uuid.UUID(make_guid(100 + self.person())).bytes_le
            ),
        )

    def master_user(self, user_index: int) -> dict:
        return self.row(
            "master_users",
            object_guid=make_guid(user_index),
            id=1000 - 7 * user_index,
            source_organization=self.choice(["corp", "annex"]),
            user_principal_name=self.name("u&{}@x"),
            ms_exch_mailbox_guid=self.maybe(self.some_guid(100)),
        )

    def cloud_user(self) -> dict:
        anchor = b64encode(uuid.UUID(make_guid(self.person())).bytes_le).decode()
        return self.row(
            "cloud_users",
            object_id=self.some_guid(200),
            listing=self.spelled(self.choice(["active", "active", "deleted"])),
            user_principal_name=self.name("u&{}@x"),
            immutable_id=self.choice([self.spelled(anchor), "", None]),
            licenses=self.some(self.license),
        )

    def mail_object(self, table_name: str, **overrides) -> dict:
        return self.row(
            table_name,
            guid=self.some_guid(),
            organization=self.choice(ORGANIZATIONS),
            primary_smtp_address=self.name("m{}@x"),
            recipient_type=self.maybe(self.choice(RECIPIENT_TYPES)),
            recipient_type_details=self.maybe(self.choice(RECIPIENT_TYPE_DETAILS)),
            exchange_guid=self.maybe(self.spelled(make_guid(100 + self.randrange(8)))),
            object_identity=self.name("corp/{}"),
            email_addresses=self.some(self.address),
            mailbox_move_status=self.maybe(
                self.spelled(self.choice(["None", "Synced", "Synced", "Failed"]))
            ),
            **overrides,
        )

    def mailbox(self) -> dict:
        return self.mail_object(
            "mailboxes",
            forwarding_address=self.name("corp/{}"),
            grant_send_on_behalf_to=self.some(lambda: self.name("corp/{}")),
            recoverable_items_quota=self.size(),
        )

    def statistics(self) -> dict:
        return self.row(
            "mailbox_stats",
            mailbox_guid=self.some_guid(100),
            database_name=self.maybe(
                self.spelled(
                    self.choice(["db1", "db1", "db1", "db2", "db3", "db4", "db9"])
                )
            ),
            disconnect_reason=self.choice(
                [None] * 6 + ["SoftDeleted", "softdeleted ", "Disabled", ""]
            ),
            total_item_size=self.size(),
            total_deleted_item_size=self.size(),
        )

    def grant(self) -> dict:
        row = {
            "permission_identity": self.randrange(300),
            "parent_permission_identity": self.maybe(self.randrange(330), 0.6),
            "assignment_type": self.spelled(
                self.choice(["Direct", "Direct", "None", "GroupMembership"])
            ),
            "permission_type": self.spelled(self.choice(ACCESS_RIGHTS)),
            "source_exchange_organization": "EMD",
            "trustee_group_object_guid": self.maybe(
                self.spelled(make_guid(self.randrange(3))), 0.7
            ),
            "trustee_identity": self.spelled(f"corp\\{self.randrange(6)}"),
        }
        for role, hot_key in (("target", 5), ("trustee", 8)):
            index = self.choice([hot_key, hot_key + 1, self.person(), self.person()])
            values = {
                "object_guid": self.spelled(make_guid(index)),
                "distinguished_name": self.spelled(
                    f"cn={index},ou={'Requests' if index % 13 == 0 else 'staff'}"
                ),
                "primary_smtp_address": self.maybe(self.spelled(f"m{index}@x"), 0.05),
                "recipient_type": self.choice(
                    RECIPIENT_TYPES + RECIPIENT_TYPES[:4] * 3
                ),
                "recipient_type_details": self.choice(
                    RECIPIENT_TYPE_DETAILS + RECIPIENT_TYPE_DETAILS[:3] * 6
                ),
            }
            row |= {
                f"{role}_{name}": self.maybe(value, 0.04 * (role == "trustee"))
                for name, value in values.items()
            }
        return row

    def edit(self, edit_id: int) -> dict:
        edited_at = self.choice(TIMESTAMPS)
        return {
            "edit_id": edit_id,
            "edit_kind": self.spelled(self.choice(["set", "set", "add", "drop"])),
            "object_guid": self.spelled(
                make_guid(self.choice([5, self.person(), self.person()]))
            ),
            "wave": self.choice([*WAVES, Decimal("10.00"), Decimal("-1.00")]),
            "edited_at": edited_at,
            "received_at": edited_at
            + timedelta(seconds=self.choice([5, 3600, 3601, 400_000])),
            "planner": self.maybe(self.choice(TEXTS)),
        }

    def csv_line(self, values: list) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if "," in text or self.random() < 0.2
                else text
            )

        if self.random() < 0.3:
            values[self.randrange(len(values))] = self.choice(
                [None, "x" * 300, 'a"b', "a\\", " 1", "1.5", "0", 2**63]
            )
        line = ",".join(map(format_field, values))
        return self.choice(
            [line] * 8 + ["", line + ",", line + '"', line[: self.randrange(len(line))]]
        )

    def json_line(self) -> str:
        record = {
            "object_guid": self.some_guid(),
            "Object_GUID": "another member",
            "user_principal_name": self.choice(TEXTS),
            "enabled": self.choice(
                [True, False, 1, 0, " TRUE ", "false", "", "maybe", [True]]
            ),
            "last_logon_date": self.choice(
                [
                    "2025-03-09T02:30:00",
                    "3/7/2025 12:05:09 AM",
                    " 12/31/2024 12:00:00 PM",
                    "2/30/2025 1:00:00 PM",
                ]
                + [
                    "2025-02-30T00:00:00",
                    "2025-03-07",
                    "1/1/2025 13:00:00 PM",
                    "",
                    "never",
                    17,
                ]
            ),
            "employee_number": self.choice([17, "017", 2.5]),
            "city": self.choice([*TEXTS, {"name": "A b", "zip": [1, None]}]),
            "proxy_addresses": self.choice(
                [self.some(self.address), "lone", '["text"]', "", 7, [1, True, ""]]
            ),
        }
        line = json.dumps(
            {
                name: self.maybe(value)
                for name, value in record.items()
                if self.random() < 0.9
            }
        )
        return self.choice(
            [line] * 20
            + [
                "",
                " ",
                "{}",
                "null",
                "17",
                f"[{line}]",
                line[:-1],
                line + "x",
                line + line,
            ]
        )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate dirty rows for every source table, keyed by table name."""
    gen = DirtyDataGenerator(seed)

    def add_duplicates(rows: list) -> list:
        return rows + gen.choices(rows, k=len(rows) // 8)

    rescan_rows = (gen.grant() for _ in range(60))
    permission_lines = [
        gen.csv_line([row[name] for name in schemas.PERMISSIONS.names])
        for row in rescan_rows
    ]
    raw_waves = [
        "1",
        "4.5",
        "2.125",
        "9.994",
        "9.995",
        "10",
        "007",
        "4,5",
        "-1",
        ".5",
        "1e0",
    ]
    batch_lines = [
        gen.csv_line([gen.choice(raw_waves), gen.some_guid()]) for _ in range(80)
    ]
    return {
        "directory_users": [
            gen.directory_user(user_index) for user_index in range(3, NUM_USERS)
        ],
        "master_users": [
            gen.master_user(user_index) for user_index in range(NUM_USERS - 6)
        ],
        "cloud_users": add_duplicates([gen.cloud_user() for _ in range(80)]),
        "cloud_domains": [
            {"domain_name": name, "is_initial": flag}
            for name, flag in (
                ("MAIL.example ", None),
                ("b.example", True),
                ("Z.example", True),
                ("a.example", False),
            )
        ],
        "recipients": add_duplicates(
            [
                gen.mail_object("recipients", manager=gen.name("corp/{}"))
                for _ in range(160)
            ]
        ),
        "mailboxes": add_duplicates([gen.mailbox() for _ in range(90)]),
        "mailbox_databases": [
            {"database_name": name, "mounted": flag}
            for name, flag in (
                ("DB1", True),
                ("db1 ", True),
                ("db2", True),
                ("db3", False),
                ("db4", None),
            )
        ],
        "mailbox_stats": add_duplicates([gen.statistics() for _ in range(100)]),
        "mailbox_permissions": add_duplicates([gen.grant() for _ in range(500)]),
        "wave_members": add_duplicates(
            [
                {"object_guid": gen.some_guid(), "wave": gen.choice(WAVES)}
                for _ in range(40)
            ]
        ),
        "wave_edits": add_duplicates([gen.edit(edit_id) for edit_id in range(120)]),
        "extract_lines": make_feed_lines("permissions", permission_lines)
        + make_feed_lines("batches", batch_lines, 1000)
        + make_feed_lines("users", [gen.json_line() for _ in range(150)], 2000)
        + make_feed_lines("Users", ["{}"], 3000),
    }
