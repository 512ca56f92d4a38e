"""Reference SQL for the warehouse jobs, written independently of the DataFrame code.

Each constant is plain SQL over the raw tables registered as views under their
own names (``rental``, ``payment``, ``dvdreview``, ``members``, ``dvd``,
``dvd_daily_stock``, ``membership``, ``genre``, ``rating``, ``states``,
``zipcode``, ``calendar``). The tests run it with DuckDB and compare the rows
with the Spark jobs. Money and ratios are computed in integer units (micro-units,
cents, whole percent) so that no floating-point rounding enters the answers.
"""

from __future__ import annotations

from starmart.sources.schemas import SPECS, STR

AS_OF_TS = "TIMESTAMP '2023-08-01 00:00:00'"
AS_OF_DATE = "DATE '2023-08-01'"

MONTH_LABEL_SQL = "['Jan','Feb','Mar','Apr','May','June','Jul','Aug','Sep','Oct','Nov','Dec']"

# Type-2 member history by replaying the extracts in time order.
MEMBERS_SNAPSHOT_CTE = """
snap_src AS (SELECT DISTINCT * FROM members),
snap_flag AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(memberlastname) OVER w AS p_last, lag(memberinitial) OVER w AS p_init,
    lag(memberaddres) OVER w AS p_addr, lag(memberphone) OVER w AS p_phone,
    lag(memberemail) OVER w AS p_email
  FROM snap_src WINDOW w AS (PARTITION BY memberid ORDER BY extracted_at)
),
snap_open AS (
  SELECT * FROM snap_flag
  WHERE rn = 1
     OR memberlastname IS DISTINCT FROM p_last OR memberinitial IS DISTINCT FROM p_init
     OR memberaddres IS DISTINCT FROM p_addr OR memberphone IS DISTINCT FROM p_phone
     OR memberemail IS DISTINCT FROM p_email
),
snap AS (
  SELECT memberid, memberfirstname, memberlastname, memberinitial, memberaddres, memberaddressid,
         memberphone, memberemail, memberpassword, membershipid, membershipsincedate,
         extracted_at AS valid_from,
         lead(extracted_at) OVER (PARTITION BY memberid ORDER BY extracted_at) AS valid_to
  FROM snap_open
)"""

MEMBER_COLS = (
    "memberid, memberfirstname, memberlastname, memberinitial, memberaddres, memberaddressid, "
    "memberphone, memberemail, memberpassword, membershipid, membershipsincedate"
)

MEMBERS_SNAPSHOT_SQL = f"WITH {MEMBERS_SNAPSHOT_CTE} SELECT * FROM snap"

STG_MEMBER_CTE = f"""{MEMBERS_SNAPSHOT_CTE},
stg_member AS (
  SELECT {MEMBER_COLS}, {AS_OF_TS} AS ingestion_timestamp,
         CASE WHEN valid_to IS NULL THEN 'Y' ELSE 'N' END AS current_flag
  FROM snap
)"""

STG_MEMBER_SQL = f"WITH {STG_MEMBER_CTE} SELECT * FROM stg_member"

DIM_MEMBERS_CTE = f"""{STG_MEMBER_CTE},
dim_members AS (
  SELECT memberid, memberfirstname, memberlastname,
    CASE WHEN memberfirstname IS NULL OR memberlastname IS NULL THEN NULL
         ELSE substr(memberfirstname, 1, 1) || substr(memberlastname, 1, 1) END AS memberinitials,
    CASE WHEN memberaddres IS NULL OR memberaddres = '' THEN '1 Null Road' ELSE memberaddres END AS memberaddress,
    coalesce(memberphone, 0) AS memberphone, memberemail, membershipsincedate,
    current_flag AS currentflag, ingestion_timestamp AS effectivetimestamp
  FROM stg_member
)"""

DIM_MEMBERS_SQL = f"WITH {DIM_MEMBERS_CTE} SELECT * FROM dim_members"

MEMBERS_AS_OF_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE}
SELECT * FROM snap
WHERE valid_from <= TIMESTAMP '2020-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2020-01-01 00:00:00')"""

RENTALS_WITH_MEMBER_VERSION_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE}
SELECT r.rentalid, r.memberid, r.dvdid, r.rentalrequestdate,
       s.memberlastname, s.memberaddres, s.memberaddressid, s.membershipid, s.valid_from
FROM rental r LEFT JOIN snap s
  ON s.memberid = r.memberid AND s.valid_from <= r.rentalrequestdate
 AND (s.valid_to IS NULL OR s.valid_to > r.rentalrequestdate)"""

STG_DATE_CTE = """stg_date AS (
  SELECT "date" AS fulldate, day_name_abv AS day, month_name_abv AS month, quarter_num AS quarter,
         replace("year", ',', '') AS year
  FROM calendar WHERE "date" > DATE '2015-01-01'
)"""

STG_DATE_SQL = f"WITH {STG_DATE_CTE} SELECT * FROM stg_date"

DIM_DATE_SQL = f"""WITH {STG_DATE_CTE}
SELECT CAST(year(fulldate) * 10000 + month(fulldate) * 100 + day(fulldate) AS BIGINT) AS dateid, *
FROM stg_date"""

STG_RATING_SQL = """SELECT ratingid, ratingname, replace(ratingdescription, '"', '') AS ratingdescription FROM rating"""

DIM_MEMBERSHIP_SQL = "SELECT membershipid, memmbershiptype AS membershiptype FROM membership"

# Whole-percent stock ratio 100 * (h - r) / h, rounded half away from zero.
PERCENT_SQL = (
    "CASE WHEN {h} = 0 OR {h} IS NULL OR {r} IS NULL THEN NULL ELSE "
    "CAST(sign({h} - {r}) * sign({h}) * ((2 * abs(100 * ({h} - {r})) + abs({h})) // (2 * abs({h}))) AS BIGINT) END"
)

FACT_INVENTORY_CTE = f"""fact_inventory AS (
  SELECT d.dvdid,
    CASE WHEN d.genreid IN (SELECT genreid FROM genre) THEN d.genreid END AS genreid,
    CASE WHEN d.ratingid IN (SELECT ratingid FROM rating) THEN d.ratingid END AS ratingid,
    CAST(202308 AS BIGINT) AS monthid,
    d.dvdquantityonhand + d.dvdquantityonrent AS dvdtotalquantity,
    d.dvdquantitylost AS dvdtotallost,
    d.dvdquantityonrent AS dvdtotalrent,
    {PERCENT_SQL.format(h='d.dvdquantityonhand', r='d.dvdquantityonrent')} AS dvdpercentagestock
  FROM dvd d
)"""

FACT_INVENTORY_SQL = f"WITH {FACT_INVENTORY_CTE} SELECT * FROM fact_inventory"

# Member value in micro-units: round(price / 30, 6) * days; discounts in cents.
MEMBER_VALUE_CTE = f"""{MEMBERS_SNAPSHOT_CTE},
cur AS (SELECT * FROM snap WHERE valid_to IS NULL),
mv AS (
  SELECT c.memberid, c.membershipid, c.memberaddressid, ms.membershipmonthlyprice AS price,
    CAST(((CAST(ms.membershipmonthlyprice AS HUGEINT) * 2000000 + 30) // 60)
         * date_diff('day', CAST(c.membershipsincedate AS DATE), {AS_OF_DATE}) AS HUGEINT) AS value_micro
  FROM cur c JOIN membership ms ON ms.membershipid = c.membershipid
),
mvd AS (
  SELECT *,
    CASE WHEN value_micro >= 300000000 THEN CAST(price AS HUGEINT) * 25
         WHEN value_micro BETWEEN 200000000 AND 299000000 THEN CAST(price AS HUGEINT) * 10
         WHEN value_micro < 100000000 THEN 0 END AS discount_cents,
    sign(value_micro) * ((abs(value_micro) + 500000) // 1000000) AS value_whole
  FROM mv
)"""

FACT_MEMBER_CTE = f"""{MEMBER_VALUE_CTE},
fact_member AS (
  SELECT m.memberid, r.dvdid, s.stateid, p.paymentid, m.membershipid, CAST(20230801 AS BIGINT) AS dateid,
         CAST(m.price AS DECIMAL(38,0)) AS membershipcost,
         CAST(m.value_whole AS DECIMAL(38,0)) AS membervalue,
         CAST(m.discount_cents AS DECIMAL(38,2)) / 100 AS discount
  FROM mvd m
  JOIN rental r ON r.memberid = m.memberid
  JOIN dvd d ON d.dvdid = r.dvdid
  JOIN payment p ON p.memberid = m.memberid
  JOIN zipcode z ON z.zipcodeid = m.memberaddressid
  JOIN states s ON s.stateid = z.stateid
)"""

FACT_MEMBER_SQL = f"WITH {FACT_MEMBER_CTE} SELECT * FROM fact_member"

MEMBER_VALUE_BY_STATE_SQL = f"""WITH {FACT_MEMBER_CTE}
SELECT s.statename, CAST(sum(f.membervalue) AS DECIMAL(38,0)) AS member_value_sum
FROM fact_member f JOIN states s ON s.stateid = f.stateid
GROUP BY s.statename"""

MOST_VALUABLE_MEMBERS_SQL = f"""WITH {FACT_MEMBER_CTE},
ds AS (SELECT memberid, sum(discount) AS discount_sum FROM fact_member GROUP BY memberid),
tuples AS (
  SELECT DISTINCT memberfirstname, memberid, memberlastname FROM snap
),
j AS (SELECT t.*, ds.discount_sum FROM tuples t JOIN ds ON ds.memberid = t.memberid WHERE ds.discount_sum IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY discount_sum DESC, memberid, memberfirstname NULLS LAST,
                                 memberlastname NULLS LAST) AS INTEGER) AS value_rank,
       memberfirstname, memberid, memberlastname, CAST(discount_sum AS DECIMAL(38,2)) AS discount_sum
FROM j
ORDER BY value_rank
LIMIT 10"""

MEMBER_LIFETIME_VALUE_SQL = f"""WITH {MEMBER_VALUE_CTE}
SELECT memberid, CAST(value_micro AS DECIMAL(38,6)) / 1000000 AS membervalue,
       row_number() OVER (ORDER BY value_micro DESC NULLS LAST, memberid) AS value_rank
FROM mvd"""

DISCOUNT_OFFERS_SQL = f"""WITH {MEMBER_VALUE_CTE}
SELECT memberid, CAST(price AS DECIMAL(38,0)) AS membershipcost,
       CAST(value_whole AS DECIMAL(38,0)) AS membervalue,
       CAST(discount_cents AS DECIMAL(38,2)) / 100 AS discount
FROM mvd"""

POPULAR_STATES_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE},
c AS (
  SELECT s.statename, count(DISTINCT m.memberid) AS member_count
  FROM snap m JOIN zipcode z ON z.zipcodeid = m.memberaddressid JOIN states s ON s.stateid = z.stateid
  WHERE m.valid_to IS NULL
  GROUP BY s.statename
)
SELECT statename, member_count,
       row_number() OVER (ORDER BY member_count DESC, statename NULLS LAST) AS popularity_rank
FROM c"""

MEMBER_VALUE_BY_STATE_ONCE_SQL = f"""WITH {MEMBER_VALUE_CTE}
SELECT s.statename, count(*) AS member_count, CAST(sum(m.value_whole) AS DECIMAL(38,0)) AS member_value_sum
FROM mvd m JOIN zipcode z ON z.zipcodeid = m.memberaddressid JOIN states s ON s.stateid = z.stateid
GROUP BY s.statename"""

REVIEW_KEY_CTE = """rk AS (
  SELECT md5(CAST(memberid AS VARCHAR) || '-' || CAST(dvdid AS VARCHAR)) AS surrogate_id, *
  FROM dvdreview
)"""

# Mean of s / c, rounded half away from zero to 2 places, as a decimal.
MEAN_SQL = (
    "CASE WHEN {c} = 0 THEN NULL ELSE CAST(sign({s}) * ((200 * abs({s}) + {c}) // (2 * {c})) AS DECIMAL(38,2)) / 100 END"
)

FACT_REVIEW_CTE = f"""{REVIEW_KEY_CTE},
t AS (
  SELECT r.surrogate_id, r.memberid, g.genreid, r.starvalue
  FROM rk r JOIN dvd d ON r.dvdid = d.dvdid JOIN genre g ON g.genreid = d.genreid
),
mo AS (
  SELECT surrogate_id, CAST(year(reviewdate) * 100 + month(reviewdate) AS BIGINT) AS monthid
  FROM rk WHERE reviewdate IS NOT NULL AND year(reviewdate) BETWEEN 2015 AND 2030
),
fr AS (
  SELECT t.memberid, t.genreid, mo.monthid, sum(t.starvalue) AS s, count(t.starvalue) AS c
  FROM t JOIN mo ON mo.surrogate_id = t.surrogate_id
  GROUP BY t.memberid, t.genreid, mo.monthid
),
fact_review AS (SELECT memberid, genreid, monthid, {MEAN_SQL.format(s='s', c='c')} AS avg_rating FROM fr)"""

FACT_REVIEW_SQL = f"WITH {FACT_REVIEW_CTE} SELECT * FROM fact_review"

FACT_REVIEW_OWN_MONTH_SQL = f"""WITH fr AS (
  SELECT r.memberid, g.genreid, CAST(year(r.reviewdate) * 100 + month(r.reviewdate) AS BIGINT) AS monthid,
         sum(r.starvalue) AS s, count(r.starvalue) AS c
  FROM dvdreview r JOIN dvd d ON r.dvdid = d.dvdid JOIN genre g ON g.genreid = d.genreid
  WHERE r.reviewdate IS NOT NULL AND year(r.reviewdate) BETWEEN 2015 AND 2030
  GROUP BY ALL
)
SELECT memberid, genreid, monthid, {MEAN_SQL.format(s='s', c='c')} AS avg_rating FROM fr"""

MEMBER_GENRE_RATINGS_SQL = f"""WITH {FACT_REVIEW_CTE}
SELECT CAST(29 AS BIGINT) AS memberid, CAST(f.monthid // 100 AS BIGINT) AS year,
       {MONTH_LABEL_SQL}[CAST(f.monthid % 100 AS INTEGER)] AS month, g.genrename,
       CAST(sum(f.avg_rating) AS DECIMAL(38,2)) AS rating_sum
FROM fact_review f LEFT JOIN genre g ON g.genreid = f.genreid
WHERE f.memberid = 29 AND f.monthid // 100 BETWEEN 2015 AND 2030
GROUP BY ALL"""

GENRE_PREFERENCE_SQL = f"""WITH a AS (
  SELECT r.memberid, g.genreid, g.genrename, sum(r.starvalue) AS s, count(r.starvalue) AS c
  FROM dvdreview r JOIN dvd d ON r.dvdid = d.dvdid JOIN genre g ON g.genreid = d.genreid
  GROUP BY ALL HAVING count(r.starvalue) > 0
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY memberid ORDER BY CAST(s AS DOUBLE) / c DESC, genreid) AS rn FROM a
)
SELECT memberid, genreid, genrename, {MEAN_SQL.format(s='s', c='c')} AS avg_rating, c AS review_count
FROM b WHERE rn = 1"""

MONTH_END_CTE = """me AS (
  SELECT dvdid, monthid, stocktimestamp, dvdquantityonhand, dvdquantityonrent, dvdquantitylost FROM (
    SELECT *, CAST(year(stocktimestamp) * 100 + month(stocktimestamp) AS BIGINT) AS monthid,
      row_number() OVER (PARTITION BY dvdid, year(stocktimestamp), month(stocktimestamp)
                         ORDER BY stocktimestamp DESC) AS rn
    FROM (SELECT DISTINCT * FROM dvd_daily_stock)
  ) WHERE rn = 1
)"""

MONTH_END_STOCK_SQL = f"WITH {MONTH_END_CTE} SELECT * FROM me"

DAILY_STOCK_SNAPSHOT_SQL = """SELECT snapshot_date, dvdid, stocktimestamp, dvdquantityonhand, dvdquantityonrent, dvdquantitylost
FROM (
  SELECT *, CAST(stocktimestamp AS DATE) AS snapshot_date,
    row_number() OVER (PARTITION BY dvdid, CAST(stocktimestamp AS DATE) ORDER BY stocktimestamp DESC) AS rn
  FROM (SELECT DISTINCT * FROM dvd_daily_stock)
) WHERE rn = 1"""

FACT_INVENTORY_MONTH_END_SQL = f"""WITH {MONTH_END_CTE}
SELECT me.dvdid,
  CASE WHEN d.genreid IN (SELECT genreid FROM genre) THEN d.genreid END AS genreid,
  CASE WHEN d.ratingid IN (SELECT ratingid FROM rating) THEN d.ratingid END AS ratingid,
  me.monthid,
  me.dvdquantityonhand + me.dvdquantityonrent AS dvdtotalquantity,
  me.dvdquantitylost AS dvdtotallost,
  me.dvdquantityonrent AS dvdtotalrent,
  {PERCENT_SQL.format(h='me.dvdquantityonhand', r='me.dvdquantityonrent')} AS dvdpercentagestock
FROM me LEFT JOIN dvd d ON d.dvdid = me.dvdid"""

DVDS_LOST_PER_MONTH_SQL = f"""WITH {MONTH_END_CTE},
m AS (SELECT monthid, sum(dvdquantitylost) AS dvds_lost FROM me GROUP BY monthid)
SELECT a.monthid, CAST(a.dvds_lost AS BIGINT) AS dvds_lost, CAST(a.dvds_lost - b.dvds_lost AS BIGINT) AS change_from_previous
FROM m a LEFT JOIN m b
  ON b.monthid = CASE WHEN a.monthid % 100 = 1 THEN a.monthid - 89 ELSE a.monthid - 1 END"""

STOCK_ASSESSMENT_SQL = f"""WITH {MONTH_END_CTE},
p AS (SELECT dvdid, monthid, {PERCENT_SQL.format(h='dvdquantityonhand', r='dvdquantityonrent')} AS pct FROM me)
SELECT dvdid, monthid, pct AS dvdpercentagestock,
  CASE WHEN pct IS NULL THEN NULL WHEN pct > 80 THEN 'over' WHEN pct < 20 THEN 'under' ELSE 'ok' END AS stock_status
FROM p"""

MOST_STOCKED_DVD_SQL = f"""SELECT *, {AS_OF_TS} AS ingestion_timestamp FROM dvd
WHERE dvdquantityonhand IS NOT NULL ORDER BY dvdquantityonhand DESC, dvdid LIMIT 1"""

TOP_DVD_TITLES_IN_STOCK_SQL = f"""WITH {FACT_INVENTORY_CTE},
t AS (
  SELECT d.dvdtitle, CAST(sum(f.dvdpercentagestock) AS BIGINT) AS stock_sum
  FROM fact_inventory f JOIN dvd d ON d.dvdid = f.dvdid GROUP BY d.dvdtitle
)
SELECT CAST(row_number() OVER (ORDER BY stock_sum DESC NULLS LAST, dvdtitle NULLS LAST) AS INTEGER) AS title_rank,
       dvdtitle, stock_sum
FROM t ORDER BY title_rank LIMIT 10"""

QUALITY_REPORT_SQL = f"""WITH {STG_MEMBER_CTE},
c AS (
  SELECT 'unique_stg_dvd_dvdid' AS check_name,
         (SELECT count(*) FROM (SELECT dvdid FROM dvd WHERE dvdid IS NOT NULL GROUP BY dvdid HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_stg_dvd_dvdid', (SELECT count(*) FROM dvd WHERE dvdid IS NULL)
  UNION ALL SELECT 'not_empty_stg_dvd_dvdtitle', (SELECT count(*) FROM dvd WHERE trim(dvdtitle, ' ') = '')
  UNION ALL SELECT 'range_stg_dvd_dvdquantityonhand', (SELECT count(*) FROM dvd WHERE dvdquantityonhand <= 0)
  UNION ALL SELECT 'range_stg_dvd_theaterreleasedate', (SELECT count(*) FROM dvd WHERE theaterreleasedate > {AS_OF_TS})
  UNION ALL SELECT 'not_null_stg_member_memberid', (SELECT count(*) FROM stg_member WHERE memberid IS NULL)
  UNION ALL SELECT 'not_empty_stg_member_memberaddres', (SELECT count(*) FROM stg_member WHERE trim(memberaddres, ' ') = '')
  UNION ALL SELECT 'membership_cost_stg_payment_amountpaid',
            (SELECT count(*) FROM payment WHERE amountpaid NOT IN (20, 25))
  UNION ALL SELECT 'stock_non_negative_stg_dvd',
            (SELECT count(*) FROM dvd WHERE dvdquantityonhand < 0 OR dvdquantityonrent < 0 OR dvdquantitylost < 0)
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM c"""

_PK = [
    ("dvd", "dvdid"), ("rental", "rentalid"), ("payment", "paymentid"), ("membership", "membershipid"),
    ("genre", "genreid"), ("rating", "ratingid"), ("states", "stateid"), ("zipcode", "zipcodeid"),
]

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _PK
)

BLANK_STRINGS_SQL = """SELECT 'dvd' AS table_name, dvdid AS row_key, 'dvdtitle' AS column_name, dvdtitle AS value
FROM dvd WHERE regexp_full_match(dvdtitle, ' *')
UNION ALL
SELECT 'members', memberid, 'memberaddres', memberaddres FROM members WHERE regexp_full_match(memberaddres, ' *')"""

OUT_OF_RANGE_VALUES_SQL = f"""SELECT dvdid, 'dvdquantityonhand_gt_0' AS check_name, CAST(dvdquantityonhand AS VARCHAR) AS value
FROM dvd WHERE dvdquantityonhand <= 0
UNION ALL
SELECT dvdid, 'theaterreleasedate_not_future', strftime(theaterreleasedate, '%Y-%m-%d %H:%M:%S')
FROM dvd WHERE theaterreleasedate > {AS_OF_TS}"""

ACCEPTED_TITLE_VALUES_SQL = """SELECT dvdtitle, count(*) AS n_records FROM dvd
WHERE dvdtitle IS NOT NULL AND dvdtitle <> 'test' GROUP BY dvdtitle"""

_FK = [
    ("dvd", "genreid", "genre", "genreid"), ("dvd", "ratingid", "rating", "ratingid"),
    ("rental", "memberid", "members", "memberid"), ("rental", "dvdid", "dvd", "dvdid"),
    ("payment", "memberid", "members", "memberid"), ("dvdreview", "memberid", "members", "memberid"),
    ("dvdreview", "dvdid", "dvd", "dvdid"), ("members", "membershipid", "membership", "membershipid"),
    ("members", "memberaddressid", "zipcode", "zipcodeid"), ("zipcode", "stateid", "states", "stateid"),
]

ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS child, CAST({cc} AS BIGINT) AS key_value, count(*) AS child_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in _FK
)

INVALID_MEMBERSHIP_PAYMENTS_SQL = """SELECT paymentid, memberid, amountpaid AS amount_paid FROM payment
WHERE amountpaid NOT IN (20, 25)"""

NEGATIVE_DVD_STOCK_SQL = """SELECT dvdid, dvdquantityonhand, dvdquantityonrent, dvdquantitylost FROM dvd
WHERE dvdquantityonhand < 0 OR dvdquantityonrent < 0 OR dvdquantitylost < 0"""

_CONSTRAINED = ["dvd", "rental", "payment", "dvdreview", "members", "membership", "genre", "rating", "states", "zipcode"]


def _constraint_parts() -> list[str]:
    parts = []
    for t in _CONSTRAINED:
        spec = SPECS[t]
        for c in spec.not_null:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) AS failures FROM {t} WHERE {c} IS NULL")
        for c, typ in spec.columns:
            if typ == STR:
                limit = 20 if c == "memberinitial" else 256
                parts.append(f"SELECT '{t}', '{c}', 'max_length', count(*) FROM {t} WHERE length({c}) > {limit}")
    for t, c in _PK:
        parts.append(
            f"SELECT '{t}', '{c}', 'primary_key', coalesce(sum(n), 0) FROM "
            f"(SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        )
    for ct, cc, pt, pc in _FK:
        parts.append(
            f"SELECT '{ct}', '{cc}', 'foreign_key', count(*) FROM {ct} WHERE {cc} IS NOT NULL "
            f"AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
        )
    return parts


CHECK_CONSTRAINTS_SQL = (
    "SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures FROM (\n"
    + "\nUNION ALL\n".join(_constraint_parts())
    + "\n) WHERE failures > 0"
)

_PROFILED = [
    "rental", "payment", "dvdreview", "members", "dvd", "dvd_daily_stock", "membership", "genre",
    "rating", "states", "zipcode", "calendar",
]

PROFILE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(\"{c}\") AS non_null, "
    f"count(DISTINCT \"{c}\") AS distinct_values FROM {t}"
    for t in _PROFILED
    for c in SPECS[t].column_names
)

STG_DVDREVIEW_LATEST_BATCH_SQL = f"""WITH {REVIEW_KEY_CTE}
SELECT * FROM rk
UNION ALL SELECT * FROM rk WHERE reviewdate = (SELECT max(reviewdate) FROM dvdreview)
UNION ALL SELECT * FROM rk WHERE reviewdate = (SELECT max(reviewdate) FROM dvdreview)"""

_RENTALS_ONCE = "SELECT DISTINCT * FROM rental WHERE rentalrequestdate IS NOT NULL"

MEMBER_ACTIVITY_BY_MONTH_SQL = f"""WITH r AS ({_RENTALS_ONCE}),
k AS (
  SELECT memberid, CAST(year(rentalrequestdate) * 100 + month(rentalrequestdate) AS BIGINT) AS monthid, dvdid,
         rentalreturneddate IS NOT NULL AS ret,
         CASE WHEN rentalreturneddate >= rentalshippeddate
              THEN date_diff('day', CAST(rentalshippeddate AS DATE), CAST(rentalreturneddate AS DATE)) END AS d
  FROM r
),
a AS (
  SELECT memberid, monthid, count(*) AS rentals, count(DISTINCT dvdid) AS distinct_dvds,
         count(*) FILTER (WHERE ret) AS returned, sum(d) AS s, count(d) AS c
  FROM k GROUP BY memberid, monthid
)
SELECT memberid, monthid, rentals, distinct_dvds, returned, rentals - returned AS not_returned,
       {MEAN_SQL.format(s='s', c='c')} AS avg_days_out
FROM a"""

MONTHLY_RENTALS_BY_GENRE_SQL = f"""WITH r AS ({_RENTALS_ONCE})
SELECT g.genreid, g.genrename, CAST(year(r.rentalrequestdate) * 100 + month(r.rentalrequestdate) AS BIGINT) AS monthid,
       count(*) AS rentals, count(DISTINCT r.memberid) AS members
FROM r JOIN dvd d ON d.dvdid = r.dvdid JOIN genre g ON g.genreid = d.genreid
GROUP BY ALL"""

STG_MONTH_SQL = f"""SELECT CAST(year(d) AS BIGINT) AS year, {MONTH_LABEL_SQL}[month(d)] AS month,
       CAST(year(d) * 100 + month(d) AS BIGINT) AS monthid
FROM generate_series(DATE '2015-01-01', DATE '2030-12-01', INTERVAL 1 MONTH) t(d)"""

FACT_MEMBER_GRAIN_SQL = f"""WITH {FACT_MEMBER_CTE}
SELECT memberid, stateid, membershipid, dateid, membershipcost, membervalue, discount, count(*) AS fact_rows
FROM fact_member GROUP BY ALL"""

PAYMENT_COVERAGE_GAPS_SQL = """WITH p AS (SELECT DISTINCT * FROM payment WHERE amountpaiddate IS NOT NULL),
s AS (
  SELECT memberid, paymentid,
         CASE WHEN amountpaiduntildate IS NOT NULL THEN max(amountpaiduntildate) OVER w END AS amountpaiduntildate,
         lead(paymentid) OVER w AS next_paymentid, lead(amountpaiddate) OVER w AS next_amountpaiddate
  FROM p WINDOW w AS (PARTITION BY memberid ORDER BY amountpaiddate, paymentid)
)
SELECT *, date_diff('day', CAST(amountpaiduntildate AS DATE), CAST(next_amountpaiddate AS DATE)) AS gap_days
FROM s
WHERE date_diff('day', CAST(amountpaiduntildate AS DATE), CAST(next_amountpaiddate AS DATE)) > 0"""

RENTAL_TURNAROUND_BY_MONTH_SQL = f"""WITH r AS ({_RENTALS_ONCE}),
k AS (
  SELECT CAST(year(rentalrequestdate) * 100 + month(rentalrequestdate) AS BIGINT) AS monthid,
         rentalshippeddate IS NOT NULL AS shipped, rentalreturneddate IS NOT NULL AS ret,
         coalesce(rentalreturneddate < rentalshippeddate, false) AS early,
         CASE WHEN rentalshippeddate >= rentalrequestdate
              THEN date_diff('day', CAST(rentalrequestdate AS DATE), CAST(rentalshippeddate AS DATE)) END AS ds,
         CASE WHEN rentalreturneddate >= rentalshippeddate
              THEN date_diff('day', CAST(rentalshippeddate AS DATE), CAST(rentalreturneddate AS DATE)) END AS d
  FROM r
),
a AS (
  SELECT monthid, count(*) AS rentals, count(*) FILTER (WHERE shipped) AS shipped,
         count(*) FILTER (WHERE ret) AS returned, count(*) FILTER (WHERE early) AS returned_before_shipped,
         sum(ds) AS ss, count(ds) AS cs, sum(d) AS s, count(d) AS c,
         quantile_disc(d, 0.5) AS median_days_out, quantile_disc(d, 0.9) AS p90_days_out
  FROM k GROUP BY monthid
)
SELECT monthid, rentals, shipped, returned, returned_before_shipped,
       {MEAN_SQL.format(s='ss', c='cs')} AS avg_days_to_ship, {MEAN_SQL.format(s='s', c='c')} AS avg_days_out,
       median_days_out, p90_days_out
FROM a"""

PLAN_LIMIT_BREACHES_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE},
r AS (SELECT DISTINCT rentalid, memberid, rentalrequestdate FROM rental WHERE rentalrequestdate IS NOT NULL),
v AS (
  SELECT r.memberid, CAST(year(r.rentalrequestdate) * 100 + month(r.rentalrequestdate) AS BIGINT) AS monthid,
         m.membershiplimitpermonth AS lim
  FROM r LEFT JOIN snap s
    ON s.memberid = r.memberid AND s.valid_from <= r.rentalrequestdate
   AND (s.valid_to IS NULL OR s.valid_to > r.rentalrequestdate)
  LEFT JOIN membership m ON m.membershipid = s.membershipid
),
a AS (SELECT memberid, monthid, count(*) AS rentals, max(lim) AS plan_limit FROM v GROUP BY memberid, monthid)
SELECT memberid, monthid, rentals, plan_limit, rentals - plan_limit AS over_limit FROM a WHERE rentals > plan_limit"""

MEMBER_COHORT_PAYMENTS_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE},
m AS (
  SELECT memberid, CAST(year(membershipsincedate) * 100 + month(membershipsincedate) AS BIGINT) AS cohort,
         year(membershipsincedate) * 12 + month(membershipsincedate) AS joined
  FROM snap WHERE valid_to IS NULL AND membershipsincedate IS NOT NULL
),
c AS (SELECT cohort, count(*) AS cohort_members FROM m GROUP BY cohort),
p AS (SELECT DISTINCT * FROM payment WHERE amountpaiddate IS NOT NULL)
SELECT cohort, CAST(year(p.amountpaiddate) * 12 + month(p.amountpaiddate) - m.joined AS BIGINT) AS months_since_joining,
       any_value(c.cohort_members) AS cohort_members, count(DISTINCT p.memberid) AS paying_members, sum(p.amountpaid) AS amount_paid
FROM p JOIN m ON m.memberid = p.memberid JOIN c USING (cohort) GROUP BY ALL"""

RENTAL_WIDE_TABLE_SQL = f"""WITH {MEMBERS_SNAPSHOT_CTE},
r AS (SELECT DISTINCT * FROM rental),
s AS (SELECT memberid, dvdid, sum(starvalue) AS s, count(starvalue) AS c FROM dvdreview GROUP BY memberid, dvdid)
SELECT r.rentalid, r.memberid, r.dvdid, r.rentalrequestdate, r.rentalshippeddate, r.rentalreturneddate,
       d.dvdtitle, g.genrename, t.ratingname, p.memmbershiptype AS membershiptype, c.cityname, st.statename,
       {MEAN_SQL.format(s='s.s', c='s.c')} AS member_rating
FROM r
LEFT JOIN snap v ON v.memberid = r.memberid AND v.valid_from <= r.rentalrequestdate AND (v.valid_to IS NULL OR v.valid_to > r.rentalrequestdate)
LEFT JOIN (SELECT DISTINCT * FROM dvd) d ON d.dvdid = r.dvdid
LEFT JOIN (SELECT DISTINCT * FROM genre) g ON g.genreid = d.genreid
LEFT JOIN (SELECT DISTINCT * FROM rating) t ON t.ratingid = d.ratingid
LEFT JOIN (SELECT DISTINCT * FROM membership) p ON p.membershipid = v.membershipid
LEFT JOIN (SELECT DISTINCT * FROM zipcode) z ON z.zipcodeid = v.memberaddressid
LEFT JOIN (SELECT DISTINCT * FROM city) c ON c.cityid = z.cityid
LEFT JOIN (SELECT DISTINCT * FROM states) st ON st.stateid = z.stateid
LEFT JOIN s ON s.memberid = r.memberid AND s.dvdid = r.dvdid"""

# Query name -> reference SQL.
GENRE_MONTH_OVERVIEW_SQL = f"""WITH {MEMBER_VALUE_CTE}, {MONTH_END_CTE},
dg AS (SELECT d.dvdid, g.genreid FROM dvd d LEFT JOIN genre g ON g.genreid = d.genreid),
stock AS (
  SELECT me.monthid, dg.genreid, sum(me.dvdquantityonhand + me.dvdquantityonrent) AS stock_copies, sum(me.dvdquantitylost) AS lost_copies
  FROM me LEFT JOIN dg ON dg.dvdid = me.dvdid GROUP BY ALL
),
stars AS (
  SELECT year(r.reviewdate) * 100 + month(r.reviewdate) AS monthid, dg.genreid, sum(r.starvalue) AS s, count(r.starvalue) AS c
  FROM dvdreview r LEFT JOIN dg ON dg.dvdid = r.dvdid WHERE r.reviewdate IS NOT NULL GROUP BY ALL
),
renters AS (
  SELECT DISTINCT year(r.rentalrequestdate) * 100 + month(r.rentalrequestdate) AS monthid, dg.genreid, r.memberid
  FROM rental r LEFT JOIN dg ON dg.dvdid = r.dvdid WHERE r.rentalrequestdate IS NOT NULL
),
worth AS (
  SELECT monthid, genreid, CAST(sum(value_micro) AS DECIMAL(38,6)) / 1000000 AS member_value
  FROM renters LEFT JOIN mv ON mv.memberid = renters.memberid GROUP BY ALL
),
cells AS (SELECT monthid, genreid FROM stock UNION SELECT monthid, genreid FROM stars UNION SELECT monthid, genreid FROM worth)
SELECT cells.monthid, cells.genreid, CAST(stock_copies AS BIGINT) AS stock_copies, CAST(lost_copies AS BIGINT) AS lost_copies,
       {MEAN_SQL.format(s='s', c='c')} AS avg_stars, member_value
FROM cells
LEFT JOIN stock ON stock.monthid = cells.monthid AND stock.genreid IS NOT DISTINCT FROM cells.genreid
LEFT JOIN stars ON stars.monthid = cells.monthid AND stars.genreid IS NOT DISTINCT FROM cells.genreid
LEFT JOIN worth ON worth.monthid = cells.monthid AND worth.genreid IS NOT DISTINCT FROM cells.genreid"""

MEMBERS_MISSING_FROM_FACT_SQL = f"""WITH {FACT_MEMBER_CTE}
SELECT c.memberid,
  c.memberid NOT IN (SELECT r.memberid FROM rental r JOIN dvd ON dvd.dvdid = r.dvdid) AS no_rental,
  c.memberid NOT IN (SELECT memberid FROM payment) AS no_payment,
  NOT coalesce(c.membershipid IN (SELECT membershipid FROM membership), FALSE) AS no_plan,
  NOT coalesce(c.memberaddressid IN (SELECT z.zipcodeid FROM zipcode z JOIN states s ON s.stateid = z.stateid), FALSE) AS no_state,
  CAST(mv.value_micro AS DECIMAL(38,6)) / 1000000 AS membervalue
FROM cur c LEFT JOIN mv ON mv.memberid = c.memberid
WHERE c.memberid NOT IN (SELECT memberid FROM fact_member)"""

REFERENCE_SQL = {
    "stg_date": STG_DATE_SQL,
    "dim_date": DIM_DATE_SQL,
    "stg_rating": STG_RATING_SQL,
    "dim_membership": DIM_MEMBERSHIP_SQL,
    "members_snapshot": MEMBERS_SNAPSHOT_SQL,
    "stg_member": STG_MEMBER_SQL,
    "dim_members": DIM_MEMBERS_SQL,
    "members_as_of": MEMBERS_AS_OF_SQL,
    "rentals_with_member_version": RENTALS_WITH_MEMBER_VERSION_SQL,
    "fact_inventory": FACT_INVENTORY_SQL,
    "fact_member": FACT_MEMBER_SQL,
    "fact_review": FACT_REVIEW_SQL,
    "fact_review_own_month": FACT_REVIEW_OWN_MONTH_SQL,
    "month_end_stock": MONTH_END_STOCK_SQL,
    "daily_stock_snapshot": DAILY_STOCK_SNAPSHOT_SQL,
    "fact_inventory_month_end": FACT_INVENTORY_MONTH_END_SQL,
    "dvds_lost_per_month": DVDS_LOST_PER_MONTH_SQL,
    "stock_assessment": STOCK_ASSESSMENT_SQL,
    "most_stocked_dvd": MOST_STOCKED_DVD_SQL,
    "top_dvd_titles_in_stock": TOP_DVD_TITLES_IN_STOCK_SQL,
    "member_genre_ratings": MEMBER_GENRE_RATINGS_SQL,
    "member_value_by_state": MEMBER_VALUE_BY_STATE_SQL,
    "most_valuable_members": MOST_VALUABLE_MEMBERS_SQL,
    "member_lifetime_value": MEMBER_LIFETIME_VALUE_SQL,
    "discount_offers": DISCOUNT_OFFERS_SQL,
    "popular_states": POPULAR_STATES_SQL,
    "member_value_by_state_once": MEMBER_VALUE_BY_STATE_ONCE_SQL,
    "genre_preference": GENRE_PREFERENCE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "blank_strings": BLANK_STRINGS_SQL,
    "out_of_range_values": OUT_OF_RANGE_VALUES_SQL,
    "accepted_title_values": ACCEPTED_TITLE_VALUES_SQL,
    "orphan_foreign_keys": ORPHAN_FOREIGN_KEYS_SQL,
    "invalid_membership_payments": INVALID_MEMBERSHIP_PAYMENTS_SQL,
    "negative_dvd_stock": NEGATIVE_DVD_STOCK_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "profile_tables": PROFILE_TABLES_SQL,
    "stg_dvdreview_latest_batch": STG_DVDREVIEW_LATEST_BATCH_SQL,
    "member_activity_by_month": MEMBER_ACTIVITY_BY_MONTH_SQL,
    "stg_month": STG_MONTH_SQL,
    "payment_coverage_gaps": PAYMENT_COVERAGE_GAPS_SQL,
    "rental_turnaround_by_month": RENTAL_TURNAROUND_BY_MONTH_SQL,
    "plan_limit_breaches": PLAN_LIMIT_BREACHES_SQL,
    "fact_member_grain": FACT_MEMBER_GRAIN_SQL,
    "monthly_rentals_by_genre": MONTHLY_RENTALS_BY_GENRE_SQL,
    "member_cohort_payments": MEMBER_COHORT_PAYMENTS_SQL,
    "rental_wide_table": RENTAL_WIDE_TABLE_SQL,
    "genre_month_overview": GENRE_MONTH_OVERVIEW_SQL,
    "members_missing_from_fact": MEMBERS_MISSING_FROM_FACT_SQL,
}
