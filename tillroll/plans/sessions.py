"""Sign-in, sign-out and session analytics over the request log and session table.

Logins are classified with one join against accounts on (realm, name, hash);
per-account session succession uses ``lead`` over the account's successful
logins.  Session counts that need an ordering (concurrency peaks) use
skew-safe running sums (``operators.prefix``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import strip_ws
from ..operators.prefix import next_values, running_sums
from ..sources.requests import distinct_requests, with_body
from ..session import cut_lineage
from ..sources.tables import Tables
from .catalog import Outcome

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
SESSION_HOURS = {"staff": 8, "customer": 24}


def _hours(realm) -> F.Column:
    return F.when(realm == "staff", F.lit(SESSION_HOURS["staff"])).otherwise(F.lit(SESSION_HOURS["customer"]))


def classify_logins(accounts: DataFrame, requests: DataFrame, at: str = "received_at") -> DataFrame:
    """Classify distinct login requests against accounts.

    Returns ``request_id, realm, name, account_id, outcome, token, client_ip, at, received_at``
    for requests whose body is a strict JSON object.
    """
    r = with_body(requests).filter(F.col("obj").isNotNull())
    name = F.when(F.col("realm") == "customer", J.json_string(F.col("obj"), "email")) \
        .otherwise(J.json_string(F.col("obj"), "username"))
    a = r.select("request_id", "realm", name.alias("name"),
                 J.json_string(F.col("obj"), "password_hash").alias("hash"),
                 J.json_string(F.col("obj"), "token").alias("token"), "client_ip",
                 F.col(at).alias("at"), "received_at")
    accts = accounts.select(F.col("realm").alias("a_realm"), F.col("login_name"), F.col("password_hash"),
                            "account_id", "is_active")
    cond = ((a.realm == accts.a_realm) & (a.name == accts.login_name) & (a.hash == accts.password_hash))
    m = a.join(accts, cond, "left")
    outcome = (F.when(F.col("account_id").isNull(), F.lit("invalid_credentials"))
               .when(~F.col("is_active"), F.lit("disabled")).otherwise(F.lit("ok")))
    return m.select("request_id", "realm", "name", "account_id", outcome.alias("outcome"), "token",
                    "client_ip", "at", "received_at")


def login_attempts(t: Tables, at: str = "received_at") -> DataFrame:
    """Classified login attempts of the whole log."""
    return classify_logins(t.accounts, distinct_requests(t, ("login",)), at)


def process_logins(t: Tables) -> Outcome:
    """Classify attempts, open sessions, supersede earlier ones, stamp last login, audit staff."""
    a = cut_lineage(login_attempts(t))
    ok = a.filter(F.col("outcome") == "ok")
    # The account's next successful login supersedes the session (skew-safe "lead").
    ok = next_values(ok, "account_id", "request_id", ["at"]).withColumnRenamed("next_at", "superseded_at") \
        .withColumn("expires_at", F.col("at") + F.make_dt_interval(hours=_hours(F.col("realm"))))
    result = (a.join(ok.select("request_id", "expires_at", "superseded_at"), "request_id", "left")
              .select("request_id", "realm",
                      F.when(F.col("outcome") != "invalid_credentials", F.col("account_id")).alias("account_id"),
                      "outcome", "expires_at", "superseded_at")
              .orderBy("request_id"))
    sessions = ok.select(F.col("request_id").alias("source_request_id"), "realm", "account_id",
                         F.col("token").alias("token_hash"), F.col("at").alias("created_at"), "expires_at",
                         F.col("client_ip").alias("ip_address"),
                         F.col("superseded_at").isNull().alias("is_active"))
    last = ok.groupBy("account_id").agg(F.max("at").alias("_last"))
    accounts = (t.accounts.join(last, "account_id", "left")
                .withColumn("last_login", F.coalesce("_last", "last_login")).select(*t.accounts.columns))
    audit = ok.filter(F.col("realm") == "staff").select(
        F.col("request_id").alias("source_id"), F.lit("LOGIN").alias("action"),
        F.col("account_id").alias("user_id"), F.lit("sessions").alias("table_affected"),
        F.col("account_id").alias("record_id"), F.col("client_ip").alias("ip_address"),
        F.col("at").alias("event_time"))
    return Outcome(result, {"new_sessions": sessions, "accounts": accounts, "audit_rows": audit})


def logout_decisions(t: Tables) -> DataFrame:
    """Per logout request: the session its token names and whether this request closed it.

    The requests are read once; requests without a token get a join key of
    their own request id (never matching, spread over all tasks).
    """
    cols = ["request_id", "realm", "token", "received_at", "client_ip"]
    r = distinct_requests(t, ("logout",), cols)
    r = r.withColumn("_tok", F.coalesce(F.col("token"), F.concat(F.lit("~"), F.col("request_id").cast("string"))))
    s = t.login_sessions.select(F.col("realm").alias("s_realm"), "token_hash", "session_id", "account_id",
                                "created_at", "expires_at", "is_active")
    m = r.join(s, (r.realm == s.s_realm) & (r._tok == s.token_hash) & r.token.isNotNull(), "left")
    best = F.max_by(F.struct("session_id", "account_id", "created_at", "expires_at", "is_active"),
                    F.struct("created_at", "session_id"))
    j = m.groupBy("request_id").agg(*[F.first(c).alias(c) for c in cols if c != "request_id"], best.alias("s"))
    live = (F.col("s.is_active")
            & ((F.col("realm") != "staff")
               | ((F.col("s.created_at") <= F.col("received_at")) & (F.col("received_at") < F.col("s.expires_at")))))
    j = cut_lineage(j.withColumn("_q", F.coalesce(live, F.lit(False))))
    first = (j.filter("_q").groupBy(F.col("s.session_id").alias("_sid"))
             .agg(F.min("request_id").alias("request_id")).withColumn("_closer", F.lit(True)))
    j = j.join(first.drop("_sid"), "request_id", "left")
    return j.select("request_id", "realm", F.col("s.session_id").alias("session_id"),
                    F.col("s.account_id").alias("account_id"),
                    F.when(F.col("_closer"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("closed"),
                    "received_at")


def apply_logouts(t: Tables) -> Outcome:
    d = cut_lineage(logout_decisions(t))
    closed = d.filter(F.col("closed") == 1).select("session_id").withColumn("_closed", F.lit(True))
    sessions = (t.login_sessions.join(closed, "session_id", "left")
                .withColumn("is_active", F.col("is_active") & F.col("_closed").isNull())
                .select(*t.login_sessions.columns))
    audit = d.filter((F.col("closed") == 1) & (F.col("realm") == "staff")).select(
        F.col("request_id").alias("source_id"), F.lit("LOGOUT").alias("action"),
        F.col("account_id").alias("user_id"), F.lit("sessions").alias("table_affected"),
        F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("string").alias("ip_address"),
        F.col("received_at").alias("event_time"))
    return Outcome(d.select("request_id", "session_id", "closed").orderBy("request_id"),
                   {"login_sessions": sessions, "audit_rows": audit})


def sweep_expired_sessions(t: Tables, as_of: dt.datetime = AS_OF) -> Outcome:
    """Deactivate staff sessions expired by ``as_of`` and count them."""
    ts = F.lit(as_of).cast("timestamp")
    s = t.login_sessions
    live_staff = (F.col("realm") == "staff") & F.col("is_active")
    swept_c = live_staff & (F.col("expires_at") <= ts)
    counts = s.agg(F.count_if(swept_c).alias("swept"),
                   F.count_if(live_staff & (F.col("expires_at") > ts)).alias("still_active"))
    result = counts.select(ts.alias("as_of"), "swept", "still_active")
    sessions = s.withColumn("is_active", F.col("is_active") & ~F.coalesce(swept_c, F.lit(False))) \
        .select(*s.columns)
    audit = result.filter(F.col("swept") > 0).select(
        F.lit(None).cast("bigint").alias("source_id"), F.lit("CLEANUP").alias("action"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit("sessions").alias("table_affected"),
        F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("string").alias("ip_address"),
        F.col("as_of").alias("event_time"))
    return Outcome(result, {"login_sessions": sessions, "audit_rows": audit})


def revoke_sessions(t: Tables, accounts: DataFrame | None = None) -> Outcome:
    """Deactivate every active staff session of disabled staff accounts."""
    if accounts is None:
        accounts = t.accounts
    disabled = accounts.filter((F.col("realm") == "staff") & ~F.col("is_active")).select("account_id")
    s = t.login_sessions
    hit = (s.filter((F.col("realm") == "staff") & F.col("is_active"))
           .join(disabled, "account_id", "left_semi").select("session_id", "account_id"))
    sessions = (s.join(hit.select("session_id").withColumn("_rev", F.lit(True)), "session_id", "left")
                .withColumn("is_active", F.col("is_active") & F.col("_rev").isNull()).select(*s.columns))
    return Outcome(hit.orderBy("session_id"), {"login_sessions": sessions})


def active_sessions(t: Tables, as_of: dt.datetime = AS_OF, active_users_only: bool = False) -> DataFrame:
    """Staff sessions live at ``as_of`` with user, role, address and minutes left."""
    ts = F.lit(as_of).cast("timestamp")
    s = t.login_sessions.filter((F.col("realm") == "staff") & F.col("is_active")
                                & (F.col("created_at") <= ts) & (F.col("expires_at") > ts))
    acc = t.accounts.filter(F.col("realm") == "staff")
    if active_users_only:
        acc = acc.filter(F.col("is_active"))
    acc = acc.select("account_id", F.col("login_name").alias("username"), "role_id")
    roles = t.staff_roles.select("role_id", "role_name")
    secs = F.floor((F.unix_micros("expires_at") - F.unix_micros(ts)) / 1_000_000)
    minutes = F.round(secs.cast("decimal(20,0)") / 60, 2).cast("decimal(10,2)")
    return (s.join(acc, "account_id").join(roles, "role_id")
            .select("session_id", "username", "role_name", "ip_address",
                    F.col("created_at").alias("login_time"), "expires_at", minutes.alias("minutes_left"))
            .orderBy(F.desc("login_time"), F.desc("session_id")))


def session_audit_events(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    logins = process_logins(t).tables["audit_rows"]
    logouts = apply_logouts(t).tables["audit_rows"]
    cleanup = sweep_expired_sessions(t, as_of).tables["audit_rows"]
    return logins.unionByName(logouts).unionByName(cleanup).orderBy("event_time", "source_id")


def failed_login_bursts(t: Tables, threshold: int = 5) -> DataFrame:
    """Names or addresses with at least ``threshold`` failed logins in one UTC hour."""
    failed = login_attempts(t).filter(F.col("outcome").isin("invalid_credentials", "disabled"))
    hour = F.date_trunc("hour", F.col("received_at"))
    by_name = failed.filter(F.col("name").isNotNull()).select(
        "realm", F.lit("name").alias("subject_kind"), F.lower(strip_ws(F.col("name"))).alias("subject"),
        hour.alias("window_start"))
    by_ip = failed.filter(F.col("client_ip").isNotNull()).select(
        "realm", F.lit("ip").alias("subject_kind"), F.col("client_ip").alias("subject"), hour.alias("window_start"))
    return (by_name.unionByName(by_ip).groupBy("realm", "subject_kind", "subject", "window_start")
            .agg(F.count("*").alias("failures")).filter(F.col("failures") >= threshold)
            .orderBy("realm", "subject_kind", "subject", "window_start"))


def session_concurrency_peaks(t: Tables) -> DataFrame:
    """Per account: most sessions covering one instant, and the earliest such instant."""
    s = t.login_sessions.filter(F.col("expires_at") > F.col("created_at"))
    events = (s.select("realm", "account_id", F.col("created_at").alias("at"), F.lit(1).alias("d"))
              .unionByName(s.select("realm", "account_id", F.col("expires_at").alias("at"), F.lit(-1).alias("d"))))
    net = (events.groupBy("realm", "account_id", "at").agg(F.sum("d").alias("d"))
           .withColumn("k", F.concat_ws("|", "realm", F.col("account_id").cast("string")))
           .withColumn("seq", F.unix_micros("at")))
    run = running_sums(net, "k", "seq", {"before": F.col("d")}, range_width=86_400_000_000 * 30)
    run = run.withColumn("cover", F.col("before") + F.col("d"))
    best = (run.groupBy("realm", "account_id")
            .agg(F.max(F.struct(F.col("cover"), (-F.col("seq")).alias("neg"))).alias("b")))
    return (best.select("realm", "account_id", F.col("b.cover").cast("bigint").alias("peak"),
                        F.timestamp_micros(-F.col("b.neg")).alias("peak_at"))
            .orderBy("realm", "account_id"))


def account_ip_spread(t: Tables, min_addresses: int = 4) -> DataFrame:
    """Accounts whose sessions came from at least ``min_addresses`` addresses in one UTC day."""
    return (t.login_sessions.groupBy("realm", "account_id", F.to_date("created_at").alias("day"))
            .agg(F.count_distinct("ip_address").alias("addresses"), F.count("*").alias("sessions"))
            .filter(F.col("addresses") >= min_addresses)
            .orderBy("realm", "account_id", "day"))


# DuckDB statements of what the reports above return (tables as views by name).
REVOKE_SESSIONS_SQL = """
SELECT s.session_id, s.account_id FROM login_sessions s
WHERE s.realm = 'staff' AND s.is_active
  AND s.account_id IN (SELECT account_id FROM accounts WHERE realm = 'staff' AND NOT is_active)
ORDER BY s.session_id
"""

ACTIVE_SESSIONS_SQL = """
SELECT s.session_id, a.login_name AS username, r.role_name, s.ip_address, s.created_at AS login_time, s.expires_at,
       ROUND(CAST(floor((epoch_us(s.expires_at) - epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00')) / 1000000)
                  AS DECIMAL(20, 0)) / 60, 2)::DECIMAL(10, 2) AS minutes_left
FROM login_sessions s JOIN accounts a ON a.account_id = s.account_id AND a.realm = 'staff'
JOIN staff_roles r ON r.role_id = a.role_id
WHERE s.realm = 'staff' AND s.is_active AND s.created_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND s.expires_at > TIMESTAMPTZ '2027-01-01 00:00:00+00'
ORDER BY login_time DESC, s.session_id DESC
"""

SWEEP_EXPIRED_SESSIONS_SQL = """
SELECT TIMESTAMPTZ '2027-01-01 00:00:00+00' AS as_of,
       COUNT(*) FILTER (WHERE realm = 'staff' AND is_active AND expires_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00') AS swept,
       COUNT(*) FILTER (WHERE realm = 'staff' AND is_active AND expires_at > TIMESTAMPTZ '2027-01-01 00:00:00+00') AS still_active
FROM login_sessions
"""

ACCOUNT_IP_SPREAD_SQL = """
SELECT realm, account_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT ip_address) AS addresses,
       COUNT(*) AS sessions
FROM login_sessions GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT ip_address) >= 4 ORDER BY 1, 2, 3
"""

SESSION_CONCURRENCY_PEAKS_SQL = """
WITH s AS (SELECT * FROM login_sessions WHERE expires_at > created_at),
e AS (SELECT realm, account_id, created_at AS moment, 1 AS d FROM s
      UNION ALL SELECT realm, account_id, expires_at, -1 FROM s),
n AS (SELECT realm, account_id, moment, SUM(d) AS d FROM e GROUP BY 1, 2, 3),
r AS (SELECT *, SUM(d) OVER (PARTITION BY realm, account_id ORDER BY moment) AS cover FROM n),
m AS (SELECT realm, account_id, MAX(cover) AS peak FROM r GROUP BY 1, 2)
SELECT r.realm, r.account_id, m.peak::BIGINT AS peak, MIN(r.moment) AS peak_at
FROM r JOIN m ON r.realm = m.realm AND r.account_id = m.account_id AND r.cover = m.peak
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

APPLY_LOGOUTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, realm, token, received_at FROM request_log WHERE kind = 'logout'),
m AS (SELECT r.*, s.session_id, s.created_at, s.expires_at, s.is_active
      FROM r LEFT JOIN login_sessions s ON s.realm = r.realm AND s.token_hash = r.token
      QUALIFY row_number() OVER (PARTITION BY r.request_id
                                 ORDER BY s.created_at DESC NULLS LAST, s.session_id DESC NULLS LAST) = 1),
q AS (SELECT *, COALESCE(is_active AND (realm <> 'staff' OR (created_at <= received_at AND received_at < expires_at)),
                         false) AS live FROM m),
f AS (SELECT session_id, MIN(request_id) AS first_id FROM q WHERE live GROUP BY 1)
SELECT q.request_id, q.session_id, CAST(CASE WHEN f.first_id = q.request_id THEN 1 ELSE 0 END AS INTEGER) AS closed
FROM q LEFT JOIN f ON f.session_id = q.session_id
ORDER BY q.request_id
"""
