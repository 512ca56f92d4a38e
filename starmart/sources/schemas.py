"""Declared schemas of the rental sources and ``typed_table``.

A ``TableSpec`` carries what the source DDL declares: column order and types,
not-null columns, the primary key, string length limits and foreign keys. The
loaders use the types; the constraint checks in ``starmart.operators.quality``
use the rest, because Parquet tables do not enforce keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = "timestamp_ntz"
DEC = "decimal(38,0)"
STR = "string"
INT = "bigint"

# Default maximum length of a declared string column, in code points.
DEFAULT_MAX_LENGTH = 256


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def string_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == STR]

    def length_limit(self, column: str) -> int:
        return self.max_length.get(column, DEFAULT_MAX_LENGTH)

    def struct_type(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl())

    def ddl(self) -> str:
        """Schema as a DDL string, accepted by ``DataFrameReader.schema``."""
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


def typed_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give ``df`` exactly the declared columns, in order, cast to the declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def _spec(name, columns, not_null=None, pk=None, max_length=None, fks=()):
    cols = tuple(columns)
    if not_null is None:
        not_null = (cols[0][0],)
    return TableSpec(name, cols, tuple(not_null), pk, dict(max_length or {}), tuple(fks))


# Raw tables as the nightly jobs receive them. ``members`` is the daily member
# extract: the member table's columns plus the extract's run time.
DVD = _spec(
    "dvd",
    [
        ("dvdid", INT), ("dvdtitle", STR), ("genreid", INT), ("ratingid", INT),
        ("dvdreleasedate", TS), ("theaterreleasedate", TS), ("dvdquantityonhand", INT),
        ("dvdquantityonrent", INT), ("dvdquantitylost", INT),
    ],
    pk="dvdid",
    fks=[("genreid", "genre", "genreid"), ("ratingid", "rating", "ratingid")],
)
RENTAL = _spec(
    "rental",
    [
        ("rentalid", INT), ("memberid", INT), ("dvdid", INT), ("rentalrequestdate", TS),
        ("rentalshippeddate", TS), ("rentalreturneddate", TS),
    ],
    not_null=("rentalid", "memberid", "dvdid"),
    pk="rentalid",
    fks=[("memberid", "members", "memberid"), ("dvdid", "dvd", "dvdid")],
)
PAYMENT = _spec(
    "payment",
    [
        ("paymentid", INT), ("memberid", INT), ("amountpaid", DEC), ("amountpaiddate", TS),
        ("amountpaiduntildate", TS),
    ],
    not_null=("paymentid", "memberid"),
    pk="paymentid",
    fks=[("memberid", "members", "memberid")],
)
DVDREVIEW = _spec(
    "dvdreview",
    [("memberid", INT), ("dvdid", INT), ("starvalue", INT), ("reviewdate", TS), ("comment", STR)],
    not_null=("memberid", "dvdid"),
    fks=[("memberid", "members", "memberid"), ("dvdid", "dvd", "dvdid")],
)
MEMBER_COLUMNS = [
    ("memberid", INT), ("memberfirstname", STR), ("memberlastname", STR), ("memberinitial", STR),
    ("memberaddres", STR), ("memberaddressid", INT), ("memberphone", INT), ("memberemail", STR),
    ("memberpassword", STR), ("membershipid", INT), ("membershipsincedate", TS),
]
MEMBER_FKS = [("membershipid", "membership", "membershipid"), ("memberaddressid", "zipcode", "zipcodeid")]
MEMBER = _spec("member", MEMBER_COLUMNS, pk="memberid", max_length={"memberinitial": 20}, fks=MEMBER_FKS)
MEMBERS = _spec(
    "members", MEMBER_COLUMNS + [("extracted_at", TS)], max_length={"memberinitial": 20}, fks=MEMBER_FKS
)
DVD_DAILY_STOCK = _spec(
    "dvd_daily_stock",
    [
        ("dvdid", INT), ("stocktimestamp", TS), ("dvdquantityonhand", INT),
        ("dvdquantityonrent", INT), ("dvdquantitylost", INT),
    ],
    not_null=("dvdid", "stocktimestamp"),
)
MEMBERSHIP = _spec(
    "membership",
    [
        ("membershipid", INT), ("memmbershiptype", STR), ("membershiplimitpermonth", INT),
        ("membershipmonthlyprice", DEC), ("membershipmonthlytax", DEC),
        ("membershipdvdlostprice", DEC), ("dvdattime", INT),
    ],
    pk="membershipid",
)
GENRE = _spec("genre", [("genreid", INT), ("genrename", STR)], pk="genreid")
RATING = _spec("rating", [("ratingid", INT), ("ratingname", STR), ("ratingdescription", STR)], pk="ratingid")
STATES = _spec("states", [("stateid", INT), ("statename", STR)], pk="stateid")
ZIPCODE = _spec(
    "zipcode",
    [("zipcodeid", INT), ("zipcode", INT), ("stateid", INT), ("cityid", INT)],
    pk="zipcodeid",
    fks=[("stateid", "states", "stateid"), ("cityid", "city", "cityid")],
)
CALENDAR = _spec(
    "calendar",
    [("date", "date"), ("day_name_abv", STR), ("month_name_abv", STR), ("quarter_num", INT), ("year", STR)],
    pk="date",
)

# Tables the source DDL declares that no model reads; they only need a schema,
# a load and constraint checks.
CITY = _spec("city", [("cityid", INT), ("cityname", STR)], pk="cityid", max_length={"cityname": 100})
MOVIEPERSON = _spec(
    "movieperson",
    [
        ("personid", INT), ("personfirstname", STR), ("personlastname", STR), ("personinitial", STR),
        ("persondateofbirth", TS),
    ],
    pk="personid",
)
ROLE = _spec("role", [("roleid", INT), ("rolename", STR)], pk="roleid")
MOVIEPERSONROLE = _spec(
    "moviepersonrole",
    [("personid", INT), ("roleid", INT), ("dvdid", INT)],
    not_null=("personid", "roleid", "dvdid"),
    fks=[("personid", "movieperson", "personid"), ("roleid", "role", "roleid"), ("dvdid", "dvd", "dvdid")],
)
RENTALQUEUE = _spec(
    "rentalqueue",
    [("memberid", INT), ("dvdid", INT), ("dateaddedinqueue", TS), ("dvdqueueposition", INT)],
    not_null=("memberid", "dvdid"),
    fks=[("memberid", "members", "memberid"), ("dvdid", "dvd", "dvdid")],
)
PAYMENT_HISTORY = _spec(
    "payment_history",
    [
        ("paymenthistoryid", INT), ("memberid", INT), ("paymentid", INT), ("amountpaid", DEC),
        ("amountpaid_new", DEC), ("amountpaiddate", TS), ("amountpaiddate_new", TS),
        ("amountpaiduntildate", TS), ("amountpaiduntildate_new", TS), ("changetype", INT),
        ("time_stamp", TS),
    ],
    pk="paymenthistoryid",
    fks=[("memberid", "members", "memberid"), ("paymentid", "payment", "paymentid")],
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        DVD, RENTAL, PAYMENT, DVDREVIEW, MEMBER, MEMBERS, DVD_DAILY_STOCK, MEMBERSHIP, GENRE, RATING,
        STATES, ZIPCODE, CALENDAR, CITY, MOVIEPERSON, ROLE, MOVIEPERSONROLE, RENTALQUEUE, PAYMENT_HISTORY,
    ]
}

# The twelve raw tables the nightly build receives.
RAW_TABLES = [
    "rental", "payment", "dvdreview", "members", "dvd", "dvd_daily_stock", "membership", "genre",
    "rating", "states", "zipcode", "calendar",
]
