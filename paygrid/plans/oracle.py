"""Reference SQL (DuckDB dialect) stating what the payroll queries return.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare the rows with the Spark query.  The
SQL is deliberately written the direct way (window functions over whole
partitions, correlated EXISTS, range joins) - it is a specification for
checking, not the scalable plan.

Every statement is the shared CTE chain ``PAYROLL_CTES`` followed by one
final SELECT.
"""

from __future__ import annotations


def _fri(d: str) -> str:
    """Friday on or before date d (isodow: Monday = 1 ... Sunday = 7)."""
    return f"(({d}) - CAST((isodow({d}) + 2) % 7 AS INTEGER))"


def _next_fri(d: str) -> str:
    """First Friday strictly after date d."""
    return f"(({d}) + CAST(7 - (isodow({d}) + 2) % 7 AS INTEGER))"


def _is_thu(d: str) -> str:
    return f"(isodow({d}) = 4)"


def _key(c: str) -> str:
    return f"lower(rtrim({c}))"


def _blank_null(c: str) -> str:
    return f"(CASE WHEN rtrim({c}) = '' THEN NULL ELSE {c} END)"


PAYROLL_CTES = f"""
WITH
cat_rows AS (SELECT DISTINCT * FROM catalog_load),
expected(set_name, n) AS (VALUES ('job', 10), ('shift_type', 3), ('holiday', 9), ('event_type', 23),
    ('movement_type', 8), ('deduction_type', 4), ('account', 3), ('error_code', 13)),
loads AS (SELECT DISTINCT load_id FROM cat_rows),
set_counts AS (SELECT load_id, set_name, count(*) AS n FROM cat_rows GROUP BY load_id, set_name),
load_rules AS (
    SELECT l.load_id, 'count_' || e.set_name AS rule, CAST(coalesce(c.n, 0) AS BIGINT) AS observed,
           coalesce(c.n, 0) = e.n AS passed
    FROM loads l CROSS JOIN expected e
    LEFT JOIN set_counts c ON c.load_id = l.load_id AND c.set_name = e.set_name
    UNION ALL
    SELECT l.load_id, 'role_code',
           (SELECT count(*) FROM cat_rows r WHERE r.load_id = l.load_id AND r.set_name = 'account'
              AND (r.role_code IS NULL OR trim(r.role_code) NOT IN ('1', '2'))), NULL
    FROM loads l
    UNION ALL
    SELECT l.load_id, 'deduction_movement',
           (SELECT count(*) FROM cat_rows d WHERE d.load_id = l.load_id AND d.set_name = 'deduction_type'
              AND NOT EXISTS (SELECT 1 FROM cat_rows m WHERE m.load_id = d.load_id AND m.set_name = 'movement_type'
                              AND {_key('m.name')} = {_key('d.movement_name')})), NULL
    FROM loads l
),
load_rules2 AS (SELECT load_id, rule, observed, coalesce(passed, observed = 0) AS passed FROM load_rules),
load_verdict AS (SELECT load_id, bool_and(passed) AS accepted FROM load_rules2 GROUP BY load_id),
acc_cat AS (
    SELECT r.*, CASE WHEN r.set_name IN ('job', 'account') THEN {_key('r.name')} ELSE CAST(r.entry_id AS VARCHAR) END AS entry_key
    FROM cat_rows r JOIN load_verdict v ON v.load_id = r.load_id AND v.accepted
),
cat_last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY set_name, entry_key ORDER BY load_id DESC, seq DESC) AS rn
                   FROM acc_cat WHERE entry_key IS NOT NULL) WHERE rn = 1),
cat_first AS (
    SELECT set_name, entry_key, name AS first_name FROM (
        SELECT *, row_number() OVER (PARTITION BY set_name, entry_key ORDER BY load_id, seq) AS rn
        FROM acc_cat WHERE entry_key IS NOT NULL) WHERE rn = 1),
catalog AS (
    SELECT l.set_name, l.entry_key,
           CASE WHEN l.set_name = 'error_code' THEN NULL WHEN l.set_name IN ('job', 'account') THEN f.first_name ELSE l.name END AS name,
           l.hourly_wage, l.start_time, l.end_time, l.day,
           CASE WHEN l.set_name <> 'movement_type' THEN NULL WHEN upper(trim(l.action)) = 'D' THEN '-' ELSE '+' END AS sign,
           l.is_mandatory, l.is_pct, l.rate, l.movement_name, l.password_hash,
           CASE WHEN l.set_name <> 'account' THEN NULL WHEN trim(l.role_code) = '1' THEN 'administrador'
                WHEN trim(l.role_code) = '2' THEN 'empleado' END AS role,
           l.message, l.entry_id
    FROM cat_last l JOIN cat_first f USING (set_name, entry_key)),
jobs AS (SELECT entry_key AS k, name, hourly_wage FROM catalog WHERE set_name = 'job'),
shifts AS (SELECT {_key('name')} AS k, name, start_time, end_time FROM catalog WHERE set_name = 'shift_type'),
dkinds AS (SELECT {_key('name')} AS k, name, coalesce(is_mandatory, false) AS is_mandatory,
                  coalesce(is_pct, false) AS is_pct, rate, movement_name FROM catalog WHERE set_name = 'deduction_type'),
hols AS (SELECT DISTINCT day FROM catalog WHERE set_name = 'holiday' AND day IS NOT NULL),
errs AS (SELECT TRY_CAST(entry_key AS INTEGER) AS code, message FROM catalog WHERE set_name = 'error_code'),
d_hire AS (SELECT DISTINCT * FROM hire_op),
d_term AS (SELECT DISTINCT * FROM terminate_op),
d_ded AS (SELECT DISTINCT * FROM deduction_op),
d_shift AS (SELECT DISTINCT * FROM shift_op),
d_mark AS (SELECT DISTINCT * FROM clock_mark),
file_rows AS (
    SELECT feed_file, op_date, (document IS NULL OR name IS NULL OR job_name IS NULL) AS missing FROM d_hire
    UNION ALL SELECT feed_file, op_date, document IS NULL FROM d_term
    UNION ALL SELECT feed_file, op_date, (document IS NULL OR action IS NULL OR deduction_name IS NULL) FROM d_ded
    UNION ALL SELECT feed_file, op_date, (document IS NULL OR shift_name IS NULL) FROM d_shift
    UNION ALL SELECT feed_file, op_date, (document IS NULL OR entry_ts IS NULL OR exit_ts IS NULL) FROM d_mark),
files AS (
    SELECT feed_file, min(op_date) AS op_date, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
           count(*) FILTER (WHERE missing) = 0 AS accepted
    FROM file_rows GROUP BY feed_file),
ok_files AS (SELECT feed_file FROM files WHERE accepted),
a_hire AS (SELECT feed_file, seq, op_date, rtrim(document) AS document, name, job_name, bank_account, hire_date,
                  username, password FROM d_hire WHERE feed_file IN (SELECT feed_file FROM ok_files)),
a_term AS (SELECT feed_file, seq, op_date, rtrim(document) AS document FROM d_term WHERE feed_file IN (SELECT feed_file FROM ok_files)),
a_ded AS (SELECT feed_file, seq, op_date, rtrim(document) AS document, action, deduction_name, fixed_amount
          FROM d_ded WHERE feed_file IN (SELECT feed_file FROM ok_files)),
a_shift AS (SELECT feed_file, seq, op_date, rtrim(document) AS document, shift_name, week_start
            FROM d_shift WHERE feed_file IN (SELECT feed_file FROM ok_files)),
a_mark AS (SELECT feed_file, seq, op_date, rtrim(document) AS document, entry_ts, exit_ts
           FROM d_mark WHERE feed_file IN (SELECT feed_file FROM ok_files)),
rej_raw AS (
    SELECT op_date, document, 51001 AS code FROM a_hire h WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.k = {_key('h.job_name')})
    UNION ALL
    SELECT op_date, document, 51002 FROM a_shift s
    WHERE {_is_thu('s.op_date')} AND coalesce(s.week_start, s.op_date + 1) = s.op_date + 1
      AND NOT EXISTS (SELECT 1 FROM shifts t WHERE t.k = {_key('s.shift_name')})),
rejects AS (SELECT r.op_date, r.document, CAST(min(r.code) AS INTEGER) AS code FROM rej_raw r GROUP BY r.op_date, r.document),
rejects_msg AS (SELECT r.*, e.message FROM rejects r LEFT JOIN errs e ON e.code = r.code),
v_hire AS (SELECT * FROM a_hire x WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = x.op_date AND r.document = x.document)),
v_term AS (SELECT * FROM a_term x WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = x.op_date AND r.document = x.document)),
v_ded AS (SELECT * FROM a_ded x WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = x.op_date AND r.document = x.document)),
v_shift AS (SELECT * FROM a_shift x WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = x.op_date AND r.document = x.document)),
v_mark AS (SELECT * FROM a_mark x WHERE NOT EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = x.op_date AND r.document = x.document)),
op_dates AS (SELECT DISTINCT op_date FROM (SELECT op_date FROM a_hire UNION ALL SELECT op_date FROM a_term
             UNION ALL SELECT op_date FROM a_ded UNION ALL SELECT op_date FROM a_shift UNION ALL SELECT op_date FROM a_mark)),
weeks AS (SELECT op_date + 1 AS week_start FROM op_dates WHERE {_is_thu('op_date')}),
weeks_m AS (SELECT week_start, min(week_start) OVER (PARTITION BY date_trunc('month', week_start)) AS month_start FROM weeks),
cal AS (
    SELECT week_start, week_start + 6 AS week_end, month_start,
           {_next_fri('last_day(month_start)')} - 1 AS month_end,
           CAST(({_next_fri('last_day(month_start)')} - 1 - month_start) // 7 + 1 AS INTEGER) AS month_thursdays
    FROM weeks_m),
first_hire AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document ORDER BY op_date, feed_file, seq) AS rn FROM v_hire)
    WHERE rn = 1),
roster AS (
    SELECT h.document, h.name, coalesce(j.name, h.job_name) AS job_name, j.hourly_wage,
           coalesce(h.hire_date, h.op_date) AS hire_date, h.op_date AS hire_op_date,
           coalesce({_blank_null('h.bank_account')}, h.document) AS bank_account,
           coalesce({_blank_null('h.username')}, h.document) AS username,
           t.td IS NULL AS active, t.td AS terminate_date,
           h.feed_file AS hire_feed_file, h.seq AS hire_seq
    FROM first_hire h
    LEFT JOIN jobs j ON j.k = {_key('h.job_name')}
    LEFT JOIN (SELECT f.document, min(t.op_date) AS td FROM first_hire f JOIN v_term t
               ON t.document = f.document AND t.op_date >= f.op_date GROUP BY f.document) t ON t.document = h.document),
asg AS (
    SELECT document, week_start, week_start + 6 AS week_end, shift_name, start_time, end_time FROM (
        SELECT s.document, s.op_date + 1 AS week_start, t.name AS shift_name, t.start_time, t.end_time,
               row_number() OVER (PARTITION BY s.document, s.op_date + 1 ORDER BY s.feed_file, s.seq) AS rn
        FROM v_shift s
        JOIN roster r ON r.document = s.document AND r.hire_op_date <= s.op_date
                     AND (r.terminate_date IS NULL OR r.terminate_date > s.op_date)
        JOIN shifts t ON t.k = {_key('s.shift_name')}
        WHERE {_is_thu('s.op_date')} AND coalesce(s.week_start, s.op_date + 1) = s.op_date + 1) WHERE rn = 1),
att AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT m.document, CAST(m.entry_ts AS DATE) AS entry_date, m.entry_ts, m.exit_ts, m.op_date,
               {_fri('CAST(m.entry_ts AS DATE)')} AS sched_week, {_fri('m.op_date')} AS pay_week, a.shift_name,
               a.start_time, a.end_time, m.feed_file, m.seq,
               row_number() OVER (PARTITION BY m.document, CAST(m.entry_ts AS DATE)
                                  ORDER BY m.op_date, m.entry_ts DESC, m.feed_file, m.seq) AS rn
        FROM v_mark m
        JOIN roster r ON r.document = m.document AND r.hire_op_date < m.op_date
        JOIN asg a ON a.document = m.document AND a.week_start = {_fri('CAST(m.entry_ts AS DATE)')}
        WHERE {_fri('m.op_date')} IN (SELECT week_start FROM cal)) WHERE rn = 1),
att_e AS (
    SELECT a.*, r.hourly_wage,
           (a.entry_date + CASE WHEN CAST(a.end_time AS TIME) <= CAST(a.start_time AS TIME) THEN 1 ELSE 0 END)
               + CAST(a.end_time AS TIME) AS shift_end
    FROM att a LEFT JOIN roster r USING (document)),
att_n AS (
    SELECT *, CAST(greatest(0, date_diff('microsecond', shift_end, exit_ts) // 3600000000) AS INTEGER) AS n_over
    FROM att_e),
ot_hours AS (
    SELECT document, entry_date, i AS hour_index, shift_end + i * INTERVAL 1 HOUR AS hour_start
    FROM (SELECT document, entry_date, shift_end, unnest(range(n_over)) AS i FROM att_n WHERE n_over > 0)),
ot_split AS (
    SELECT document, entry_date, CAST(hour_index AS INTEGER) AS hour_index, hour_start,
           (isodow(CAST(hour_start AS DATE)) = 7 OR CAST(hour_start AS DATE) IN (SELECT day FROM hols)) AS is_double
    FROM ot_hours),
dbl AS (SELECT document, entry_date, count(*) FILTER (WHERE is_double) AS d FROM ot_split GROUP BY ALL),
priced0 AS (
    SELECT a.document, a.entry_date, a.sched_week, a.pay_week, a.shift_name, a.op_date, a.entry_ts,
           CAST(least(8, greatest(0, date_diff('minute', a.entry_ts, least(a.exit_ts, a.shift_end))) // 60) AS INTEGER) AS ordinary_hours,
           CAST(a.n_over - coalesce(d.d, 0) AS INTEGER) AS normal_hours,
           CAST(coalesce(d.d, 0) AS INTEGER) AS double_hours,
           CAST(round(a.hourly_wage, 2) AS DECIMAL(14, 2)) AS wage
    FROM att_n a LEFT JOIN dbl d USING (document, entry_date)),
priced AS (
    SELECT *, CAST(ordinary_amount + normal_amount + double_amount AS DECIMAL(14, 2)) AS gross FROM (
        SELECT *, CAST(round(ordinary_hours * wage, 2) AS DECIMAL(14, 2)) AS ordinary_amount,
               CAST(round(normal_hours * wage * 1.5, 2) AS DECIMAL(14, 2)) AS normal_amount,
               CAST(round(double_hours * wage * 2, 2) AS DECIMAL(14, 2)) AS double_amount FROM priced0)),
mov AS (
    SELECT p.document, p.entry_date, x.mid AS movement_type_id, c.name AS movement_name,
           CAST(x.h AS DECIMAL(8, 2)) AS hours, x.a AS amount, p.sched_week, p.pay_week
    FROM priced p,
         (VALUES (1), (2), (3)) v(mid),
         LATERAL (SELECT v.mid AS mid,
                         CASE v.mid WHEN 1 THEN p.ordinary_hours WHEN 2 THEN p.normal_hours ELSE p.double_hours END AS h,
                         CASE v.mid WHEN 1 THEN p.ordinary_amount WHEN 2 THEN p.normal_amount ELSE p.double_amount END AS a) x
    LEFT JOIN catalog c ON c.set_name = 'movement_type' AND c.entry_key = CAST(x.mid AS VARCHAR)
    WHERE x.h > 0),
wgross AS (
    SELECT document, pay_week AS week_start, CAST(sum(ordinary_hours) AS BIGINT) AS ordinary_hours,
           CAST(sum(normal_hours) AS BIGINT) AS normal_hours, CAST(sum(double_hours) AS BIGINT) AS double_hours,
           CAST(sum(gross) AS DECIMAL(16, 2)) AS gross
    FROM priced GROUP BY document, pay_week),
lastmark AS (
    SELECT document, sched_week AS week_start, entry_date, entry_ts, op_date FROM (
        SELECT *, row_number() OVER (PARTITION BY document, sched_week ORDER BY op_date DESC, entry_ts DESC) AS rn FROM att)
    WHERE rn = 1),
touched AS (
    SELECT op_date, document FROM a_hire UNION SELECT op_date, document FROM a_term
    UNION SELECT op_date, document FROM a_ded UNION SELECT op_date, document FROM a_shift
    UNION SELECT op_date, document FROM a_mark),
rollover AS (
    SELECT d.op_date, r.document FROM op_dates d JOIN roster r
      ON {_is_thu('d.op_date')} AND r.hire_op_date <= d.op_date AND (r.terminate_date IS NULL OR r.terminate_date >= d.op_date)),
wl AS (SELECT op_date, document FROM touched UNION SELECT op_date, document FROM rollover),
worklist AS (
    SELECT op_date, document, CAST(rank() OVER (PARTITION BY op_date ORDER BY document) AS INTEGER) AS order_no,
           {_is_thu('op_date')} AS thursday FROM wl),
ok_pairs AS (SELECT op_date, document FROM wl EXCEPT SELECT op_date, document FROM rejects),
hired_pairs AS (
    SELECT p.op_date, p.document, r.terminate_date FROM ok_pairs p
    JOIN roster r ON r.document = p.document AND r.hire_op_date <= p.op_date),
spine_keys AS (
    SELECT document, {_fri('op_date')} AS week_start FROM hired_pairs
    UNION
    SELECT document, op_date + 1 FROM hired_pairs
    WHERE {_is_thu('op_date')} AND (terminate_date IS NULL OR terminate_date > op_date)),
spine AS (
    SELECT k.document, c.week_start, c.week_end, c.month_start,
           EXISTS (SELECT 1 FROM ok_pairs o WHERE o.document = k.document AND o.op_date = c.week_end) AS closed
    FROM spine_keys k JOIN cal c ON c.week_start = k.week_start),
grants AS (
    SELECT r.document, k.name AS deduction_name, r.hire_date AS start_date, CAST(NULL AS DATE) AS end_date,
           CAST(0 AS DECIMAL(12, 2)) AS fixed_amount
    FROM roster r CROSS JOIN (SELECT DISTINCT name FROM dkinds WHERE is_mandatory) k),
ded_ops AS (
    SELECT d.*, k.name AS kind, lower(trim(d.action)) AS act
    FROM v_ded d
    JOIN dkinds k ON k.k = {_key('d.deduction_name')} AND NOT k.is_mandatory
    JOIN roster r ON r.document = d.document AND r.hire_op_date <= d.op_date
    WHERE lower(trim(d.action)) IN ('attach', 'detach')),
ded_seq AS (
    SELECT *, lag(act, 1, 'detach') OVER (PARTITION BY document, kind
              ORDER BY op_date, CASE WHEN act = 'attach' THEN 0 ELSE 1 END, feed_file, seq) AS prev
    FROM ded_ops),
ded_changes AS (
    SELECT *, {_next_fri('op_date')} AS eff FROM ded_seq WHERE act <> prev),
ded_iv AS (
    SELECT document, kind AS deduction_name, eff AS start_date, end_date,
           CAST(coalesce(fixed_amount, 0) AS DECIMAL(12, 2)) AS fixed_amount FROM (
        SELECT *, lead(eff) OVER (PARTITION BY document, kind
                  ORDER BY op_date, CASE WHEN act = 'attach' THEN 0 ELSE 1 END, feed_file, seq) AS end_date
        FROM ded_changes) WHERE act = 'attach'),
validity AS (SELECT * FROM grants UNION ALL SELECT * FROM ded_iv),
charges AS (
    SELECT s.document, s.week_start, v.deduction_name, k.is_pct, k.rate,
           CASE WHEN k.is_pct THEN CAST(round(coalesce(g.gross, 0) * k.rate, 2) AS DECIMAL(14, 2))
                ELSE CAST(CAST((CAST(v.fixed_amount * 100 AS BIGINT) * 2 + c.month_thursdays) // (2 * c.month_thursdays)
                               AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(14, 2)) END AS amount,
           lm.entry_date AS mark_entry_date, c.month_start
    FROM spine s
    JOIN validity v ON v.document = s.document AND v.start_date <= s.week_start
                   AND (v.end_date IS NULL OR v.end_date > s.week_start)
    JOIN lastmark lm ON lm.document = s.document AND lm.week_start = s.week_start
    LEFT JOIN wgross g ON g.document = s.document AND g.week_start = s.week_start
    LEFT JOIN dkinds k ON k.name = v.deduction_name
    JOIN cal c ON c.week_start = s.week_start
    WHERE s.closed),
weekly AS (
    SELECT s.document, s.week_start, s.week_end,
           coalesce(g.ordinary_hours, 0) AS ordinary_hours, coalesce(g.normal_hours, 0) AS normal_hours,
           coalesce(g.double_hours, 0) AS double_hours,
           CAST(coalesce(g.gross, 0) AS DECIMAL(16, 2)) AS gross,
           CAST(coalesce(d.s, 0) AS DECIMAL(16, 2)) AS deductions,
           CAST(coalesce(g.gross, 0) - coalesce(d.s, 0) AS DECIMAL(16, 2)) AS net,
           s.closed, s.month_start
    FROM spine s
    LEFT JOIN wgross g ON g.document = s.document AND g.week_start = s.week_start
    LEFT JOIN (SELECT document, week_start, sum(amount) AS s FROM charges GROUP BY ALL) d
           ON d.document = s.document AND d.week_start = s.week_start)
"""

_Q = {
    "catalog_load_validation": """
SELECT l.load_id, l.rule, l.observed, l.passed, v.accepted FROM load_rules2 l JOIN load_verdict v USING (load_id)""",
    "catalog_ingest": """
SELECT set_name, entry_key, name, hourly_wage, start_time, end_time, day, sign, is_mandatory, is_pct, rate,
       movement_name, password_hash, role, message FROM catalog""",
    "op_file_validation": "SELECT feed_file, op_date, n_rows, n_missing, accepted FROM files",
    "op_rejects": "SELECT op_date, document, code, message FROM rejects_msg",
    "pay_calendar": "SELECT week_start, week_end, month_start, month_end, month_thursdays FROM cal",
    "employee_roster": """
SELECT document, name, job_name, hourly_wage, hire_date, hire_op_date, bank_account, username, active,
       terminate_date FROM roster""",
    "shift_assignment": "SELECT * FROM asg",
    "attendance_fact": """
SELECT document, entry_date, entry_ts, exit_ts, op_date, sched_week, pay_week, shift_name FROM att""",
    "mark_pricing": """
SELECT document, entry_date, ordinary_hours, normal_hours, double_hours, ordinary_amount, normal_amount,
       double_amount, gross, sched_week, pay_week FROM priced""",
    "overtime_hour_split": "SELECT * FROM ot_split",
    "movement_fact": "SELECT * FROM mov",
    "weekly_gross": "SELECT * FROM wgross",
    "last_mark_per_week": "SELECT * FROM lastmark",
    "close_worklist": "SELECT * FROM worklist",
    "payroll_spine": "SELECT * FROM spine",
    "mandatory_deduction_grant": "SELECT * FROM grants",
    "deduction_validity": "SELECT * FROM validity",
    "deduction_charges": "SELECT * FROM charges",
    "weekly_payroll": """
SELECT document, week_start, week_end, ordinary_hours, normal_hours, double_hours, gross, deductions, net, closed
FROM weekly""",
    "monthly_payroll": """
SELECT w.document, w.month_start, c.month_end, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross,
       CAST(sum(deductions) AS DECIMAL(18, 2)) AS deductions, CAST(sum(net) AS DECIMAL(18, 2)) AS net,
       CAST(count(*) AS INTEGER) AS n_weeks
FROM weekly w JOIN (SELECT DISTINCT month_start, month_end FROM cal) c USING (month_start)
WHERE w.closed GROUP BY w.document, w.month_start, c.month_end""",
    "report_weekly_top10": """
SELECT document, week_start, rank, gross, ordinary_hours, normal_hours, double_hours, deductions, net FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY document ORDER BY week_start DESC) AS INTEGER) AS rank FROM weekly)
WHERE rank <= 10""",
    "report_monthly_top12": """
SELECT * FROM (
    SELECT document, month_start, CAST(row_number() OVER (PARTITION BY document ORDER BY month_start DESC) AS INTEGER) AS rank,
           gross, deductions, net FROM (
        SELECT document, month_start, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross,
               CAST(sum(deductions) AS DECIMAL(18, 2)) AS deductions, CAST(sum(net) AS DECIMAL(18, 2)) AS net
        FROM weekly GROUP BY document, month_start))
WHERE rank <= 12""",
    "report_week_deductions": """
SELECT document, week_start, deduction_name, any_value(is_pct) AS is_pct,
       CASE WHEN any_value(is_pct) THEN any_value(rate) END AS rate, CAST(sum(amount) AS DECIMAL(16, 2)) AS amount
FROM charges GROUP BY document, week_start, deduction_name""",
    "labor_cost_by_job_week": """
SELECT r.job_name, g.week_start, count(DISTINCT g.document) AS employees,
       CAST(sum(g.ordinary_hours) AS BIGINT) AS ordinary_hours, CAST(sum(g.normal_hours) AS BIGINT) AS normal_hours,
       CAST(sum(g.double_hours) AS BIGINT) AS double_hours, CAST(sum(g.gross) AS DECIMAL(18, 2)) AS gross
FROM wgross g JOIN roster r USING (document) GROUP BY r.job_name, g.week_start""",
    "deduction_register_month": """
SELECT month_start, deduction_name, count(DISTINCT document) AS employees, count(*) AS charges,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS amount FROM charges GROUP BY month_start, deduction_name""",
    "payroll_reconciliation": """
SELECT * FROM (
    SELECT coalesce(g.document, m.document) AS document, coalesce(g.week_start, m.week_start) AS week_start,
           CAST(coalesce(g.gross, 0) AS DECIMAL(16, 2)) AS gross_paid,
           CAST(coalesce(m.s, 0) AS DECIMAL(16, 2)) AS movements_shown,
           CAST(coalesce(g.gross, 0) - coalesce(m.s, 0) AS DECIMAL(16, 2)) AS difference
    FROM wgross g FULL OUTER JOIN (SELECT document, sched_week AS week_start, sum(amount) AS s FROM mov GROUP BY ALL) m
      ON g.document = m.document AND g.week_start = m.week_start)
WHERE difference <> 0""",
    "late_mark_report": f"""
SELECT {_fri('op_date')} AS pay_week, count(*) AS marks,
       count(*) FILTER (WHERE lag = 0) AS same_day, count(*) FILTER (WHERE lag = 1) AS next_day,
       count(*) FILTER (WHERE lag >= 2) AS late, count(*) FILTER (WHERE lag < 0) AS early,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT op_date, op_date - CAST(entry_ts AS DATE) AS lag FROM a_mark WHERE entry_ts IS NOT NULL)
GROUP BY 1""",
}


_Q.update({
    "dim_upsert_by_id": """
SELECT set_name, TRY_CAST(entry_key AS INTEGER) AS entry_id, name, start_time, end_time, day, sign, is_mandatory, is_pct,
       rate, movement_name
FROM catalog WHERE set_name IN ('shift_type', 'holiday', 'event_type', 'movement_type', 'deduction_type')""",
    "dim_upsert_by_name": """
SELECT set_name, entry_key, name, CASE WHEN set_name = 'job' THEN hourly_wage END AS hourly_wage,
       CASE WHEN set_name = 'account' THEN password_hash END AS password_hash,
       CASE WHEN set_name = 'account' THEN role END AS role,
       CASE WHEN set_name = 'error_code' THEN message END AS message
FROM catalog WHERE set_name IN ('job', 'account', 'error_code')""",
    "seed_insert_only": """
WITH cur AS (SELECT set_name, entry_key, name, role, password_hash FROM catalog WHERE set_name IN ('event_type', 'account')),
seeds(set_name, entry_key, name, role, password_hash) AS (VALUES
    ('event_type', '1', 'Login exitoso', NULL, NULL), ('event_type', '2', 'Login fallido', NULL, NULL),
    ('event_type', '3', 'Login deshabilitado', NULL, NULL), ('event_type', '4', 'Logout', NULL, NULL),
    ('account', 'admin', 'admin', 'administrador', NULL))
SELECT * FROM cur UNION ALL
SELECT * FROM seeds s WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.set_name = s.set_name AND c.entry_key = s.entry_key)""",
    "op_name_resolution": """
SELECT src AS source, feed_file, seq, raw_name, c.name AS resolved_name, c.entry_key AS resolved_key
FROM (SELECT DISTINCT 'hire_op' AS src, feed_file, seq, job_name AS raw_name, 'job' AS cat FROM hire_op
      UNION ALL SELECT DISTINCT 'shift_op', feed_file, seq, shift_name, 'shift_type' FROM shift_op
      UNION ALL SELECT DISTINCT 'deduction_op', feed_file, seq, deduction_name, 'deduction_type' FROM deduction_op) o
LEFT JOIN (SELECT set_name, lower(rtrim(name)) AS k, name, entry_key FROM catalog) c
  ON c.set_name = o.cat AND c.k = lower(rtrim(o.raw_name))""",
    "account_provision": """
WITH emp AS (
    SELECT r.*, lower(rtrim(r.username)) AS k FROM roster r),
creators AS (
    SELECT k, document, username, row_number() OVER (PARTITION BY k ORDER BY hire_op_date, hire_feed_file, hire_seq) AS rn
    FROM emp),
per_key AS (SELECT k, count(*) AS n, bool_or(terminate_date IS NOT NULL) AS any_term FROM emp GROUP BY k),
cat_acc AS (SELECT entry_key AS k, name, role FROM catalog WHERE set_name = 'account')
SELECT coalesce(c.name, cr.username) AS username, coalesce(c.role, 'empleado') AS role,
       CAST(coalesce(p.n, 0) AS INTEGER) AS n_employees, NOT coalesce(p.any_term, false) AS active,
       CASE WHEN c.k IS NULL THEN cr.document END AS created_by
FROM (SELECT k FROM cat_acc UNION SELECT k FROM per_key) keys
LEFT JOIN cat_acc c USING (k) LEFT JOIN per_key p USING (k)
LEFT JOIN (SELECT * FROM creators WHERE rn = 1) cr USING (k)""",
    "terminate_direct_codes": """
SELECT t.feed_file, t.seq, t.document,
       CASE WHEN r.document IS NOT NULL AND r.hire_op_date <= t.op_date THEN 0 ELSE 50001 END AS code,
       CASE WHEN r.document IS NOT NULL AND r.hire_op_date <= t.op_date
            THEN coalesce(r.terminate_date < t.op_date, false) END AS already_inactive
FROM (SELECT DISTINCT * FROM a_term) t LEFT JOIN roster r USING (document)""",
    "mark_week_lookup": f"""
SELECT m.feed_file, m.seq, m.document, CAST(m.entry_ts AS DATE) AS entry_date,
       cs.week_start AS sched_week, cs.month_start AS sched_month, m.op_date,
       cp.week_start AS pay_week, cp.month_start AS pay_month
FROM (SELECT DISTINCT * FROM v_mark WHERE entry_ts IS NOT NULL) m
LEFT JOIN cal cs ON cs.week_start = {_fri('CAST(m.entry_ts AS DATE)')}
LEFT JOIN cal cp ON cp.week_start = {_fri('m.op_date')}""",
    "deduction_valid_at_week": """
SELECT s.document, s.week_start, v.deduction_name, v.start_date, v.end_date, v.fixed_amount
FROM spine s JOIN validity v ON v.document = s.document AND v.start_date <= s.week_start
 AND (v.end_date IS NULL OR v.end_date > s.week_start)""",
    "deduction_by_month": """
WITH closed AS (SELECT * FROM spine WHERE closed),
created AS (
    SELECT c.document, c.month_start, v.deduction_name FROM closed c JOIN validity v ON v.document = c.document
      AND v.start_date <= c.week_end + 1 AND (v.end_date IS NULL OR v.end_date > c.week_end + 1)
    UNION
    SELECT n.document, n.month_start, v.deduction_name FROM closed c
    JOIN spine n ON n.document = c.document AND n.week_start = c.week_end + 1
    JOIN validity v ON v.document = c.document
      AND v.start_date <= c.week_end + 1 AND (v.end_date IS NULL OR v.end_date > c.week_end + 1))
SELECT k.document, k.month_start, k.deduction_name, CAST(coalesce(sum(ch.amount), 0) AS DECIMAL(16, 2)) AS amount
FROM created k LEFT JOIN charges ch
  ON ch.document = k.document AND ch.month_start = k.month_start AND ch.deduction_name = k.deduction_name
GROUP BY k.document, k.month_start, k.deduction_name""",
    "running_gross_balance": """
WITH lines AS (
    SELECT document, pay_week AS week_start, 0 AS sec, entry_date, movement_type_id, NULL AS dname,
           movement_name AS kind, CAST(amount AS DECIMAL(14, 2)) AS amount FROM mov
    UNION ALL
    SELECT document, week_start, 1, NULL, NULL, deduction_name, deduction_name, CAST(-amount AS DECIMAL(14, 2))
    FROM charges)
SELECT document, week_start,
       CAST(row_number() OVER w AS INTEGER) AS line_no, kind, amount,
       CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(16, 2)) AS balance
FROM lines
WINDOW w AS (PARTITION BY document, week_start ORDER BY sec, entry_date, movement_type_id, dname)""",
    "report_employee_list": "SELECT document, name, job_name, active FROM roster",
    "report_weekly_payrolls": """
SELECT w.document, r.name, w.week_start, strftime(w.week_start, '%Y-%m-%d') AS week_start_text,
       strftime(w.week_end, '%Y-%m-%d') AS week_end_text, w.gross, w.ordinary_hours, w.normal_hours, w.double_hours
FROM weekly w JOIN roster r USING (document)""",
    "report_week_movements": """
SELECT m.document, m.sched_week AS week_start, m.entry_date, a.entry_ts, a.exit_ts, m.movement_name, m.hours, m.amount
FROM mov m JOIN att a USING (document, entry_date)
WHERE lower(rtrim(m.movement_name)) NOT IN (SELECT lower(rtrim(movement_name)) FROM dkinds WHERE movement_name IS NOT NULL)""",
    "report_month_deductions": """
WITH months AS (SELECT DISTINCT month_start, month_end FROM cal)
SELECT ch.document, mo.month_start, ch.deduction_name, any_value(ch.is_pct) AS is_pct,
       CASE WHEN any_value(ch.is_pct) THEN any_value(ch.rate) END AS rate,
       CAST(sum(ch.amount) AS DECIMAL(16, 2)) AS amount
FROM charges ch JOIN months mo ON ch.mark_entry_date BETWEEN mo.month_start AND mo.month_end
GROUP BY ch.document, mo.month_start, ch.deduction_name""",
    "payroll_export_text": """
SELECT document, strftime(week_start, '%Y-%m-%d') AS week_text, deduction_name,
       CASE WHEN is_pct THEN CAST(CAST(rate AS DECIMAL(18, 4)) AS VARCHAR) || '%' END AS rate_text,
       '¢' || CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR) AS amount_text
FROM (SELECT document, week_start, deduction_name, any_value(is_pct) AS is_pct, any_value(rate) AS rate, sum(amount) AS amount
      FROM charges GROUP BY ALL)""",
    "overtime_by_shift_month": """
SELECT p.shift_name, c.month_start, count(*) AS marks,
       count(*) FILTER (WHERE p.normal_hours + p.double_hours > 0) AS marks_with_overtime,
       CAST(sum(p.normal_hours) AS BIGINT) AS normal_hours, CAST(sum(p.double_hours) AS BIGINT) AS double_hours,
       CAST(sum(p.normal_amount) AS DECIMAL(18, 2)) AS normal_amount,
       CAST(sum(p.double_amount) AS DECIMAL(18, 2)) AS double_amount
FROM priced p JOIN cal c ON c.week_start = p.sched_week GROUP BY p.shift_name, c.month_start""",
    "holiday_premium_by_day": """
SELECT CAST(o.hour_start AS DATE) AS day, CAST(o.hour_start AS DATE) IN (SELECT day FROM hols) AS is_holiday,
       count(*) AS hours, count(DISTINCT o.document) AS employees,
       CAST(sum(CAST(round(r.hourly_wage, 2) AS DECIMAL(14, 2)) * 2) AS DECIMAL(18, 2)) AS amount
FROM ot_split o JOIN roster r USING (document) WHERE o.is_double GROUP BY 1, 2""",
    "headcount_by_week": """
SELECT * FROM (
    SELECT c.week_start, r.job_name,
           count(*) FILTER (WHERE r.hire_op_date <= c.week_end AND (r.terminate_date IS NULL OR r.terminate_date >= c.week_start)) AS active,
           count(*) FILTER (WHERE r.hire_op_date BETWEEN c.week_start AND c.week_end) AS hires,
           count(*) FILTER (WHERE r.terminate_date BETWEEN c.week_start AND c.week_end) AS terminations
    FROM cal c CROSS JOIN roster r GROUP BY c.week_start, r.job_name)
WHERE active > 0 OR hires > 0 OR terminations > 0""",
    "schedule_adherence": """
SELECT document, sched_week, count(*) AS marks, count(*) FILTER (WHERE late > 0) AS late_marks,
       CAST(sum(late) AS BIGINT) AS total_late_minutes, CAST(max(late) AS BIGINT) AS max_late_minutes
FROM (SELECT document, sched_week,
             greatest(0, date_diff('minute', entry_date + CAST(start_time AS TIME), entry_ts)) AS late FROM att)
GROUP BY document, sched_week""",
    "unpriced_marks_report": f"""
WITH m AS (SELECT DISTINCT feed_file, seq, op_date, document, entry_ts, exit_ts FROM clock_mark)
SELECT m.feed_file, m.seq, m.document, m.op_date,
       CASE WHEN m.feed_file NOT IN (SELECT feed_file FROM ok_files) THEN 'refused_file'
            WHEN EXISTS (SELECT 1 FROM rejects r WHERE r.op_date = m.op_date AND r.document = rtrim(m.document)) THEN 'rejected_day'
            WHEN NOT EXISTS (SELECT 1 FROM roster r WHERE r.document = rtrim(m.document)) THEN 'unknown_employee'
            WHEN (SELECT hire_op_date FROM roster r WHERE r.document = rtrim(m.document)) >= m.op_date THEN 'not_yet_hired'
            WHEN NOT EXISTS (SELECT 1 FROM asg s WHERE s.document = rtrim(m.document)
                             AND s.week_start = {_fri('CAST(m.entry_ts AS DATE)')}) THEN 'no_shift'
            WHEN {_fri('m.op_date')} NOT IN (SELECT week_start FROM cal) THEN 'no_pay_week'
            ELSE 'duplicate' END AS reason
FROM m WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.feed_file = m.feed_file AND a.seq = m.seq)""",
    "duplicate_op_report": """
SELECT 'hire_op' AS table_name, 'exact_repeat' AS "check", (SELECT count(*) FROM hire_op) - (SELECT count(*) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document), name, job_name, bank_account, hire_date, username, password FROM hire_op)) AS count
UNION ALL SELECT 'terminate_op', 'exact_repeat', (SELECT count(*) FROM terminate_op) - (SELECT count(*) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) FROM terminate_op))
UNION ALL SELECT 'deduction_op', 'exact_repeat', (SELECT count(*) FROM deduction_op) - (SELECT count(*) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document), action, deduction_name, fixed_amount FROM deduction_op))
UNION ALL SELECT 'shift_op', 'exact_repeat', (SELECT count(*) FROM shift_op) - (SELECT count(*) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document), shift_name, week_start FROM shift_op))
UNION ALL SELECT 'clock_mark', 'exact_repeat', (SELECT count(*) FROM clock_mark) - (SELECT count(*) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document), entry_ts, exit_ts FROM clock_mark))
UNION ALL SELECT 'hire_op', 'key_conflict', (SELECT count(*) FROM (SELECT rtrim(document) d FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) AS document, name, job_name, bank_account, hire_date, username, password FROM hire_op) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'terminate_op', 'key_conflict', (SELECT count(*) FROM (SELECT document FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) AS document FROM terminate_op) GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'shift_op', 'key_conflict', (SELECT count(*) FROM (SELECT document, op_date + 1 FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) AS document, shift_name, week_start FROM shift_op) GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'clock_mark', 'key_conflict', (SELECT count(*) FROM (SELECT document, CAST(entry_ts AS DATE) FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) AS document, entry_ts, exit_ts FROM clock_mark) GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'deduction_op', 'key_conflict', (SELECT count(*) FROM (SELECT document, op_date, lower(rtrim(deduction_name)), action FROM (SELECT DISTINCT feed_file, seq, op_date, rtrim(document) AS document, action, deduction_name, fixed_amount FROM deduction_op) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1))""",
    "payroll_quality_checks": """
SELECT 'net_is_gross_minus_deductions' AS rule, (SELECT count(*) FROM weekly WHERE net <> gross - deductions) AS violations
UNION ALL SELECT 'movements_sum_to_gross', (SELECT count(*) FROM priced p WHERE p.gross <> coalesce((SELECT sum(amount) FROM mov m WHERE m.document = p.document AND m.entry_date = p.entry_date), 0))
UNION ALL SELECT 'validity_no_overlap', (SELECT count(*) FROM validity a JOIN validity b ON a.document = b.document AND a.deduction_name = b.deduction_name
    AND (a.start_date, coalesce(a.end_date, DATE '9999-12-31')) < (b.start_date, coalesce(b.end_date, DATE '9999-12-31'))
    AND b.start_date < coalesce(a.end_date, DATE '9999-12-31') AND a.start_date < coalesce(b.end_date, DATE '9999-12-31')
    WHERE (a.end_date IS NULL OR a.end_date > a.start_date) AND (b.end_date IS NULL OR b.end_date > b.start_date))
UNION ALL SELECT 'month_has_thursday', (SELECT count(*) FROM cal WHERE month_thursdays < 1)
UNION ALL SELECT 'one_deduction_per_movement_kind', (SELECT count(*) FROM (SELECT lower(rtrim(movement_name)) FROM dkinds GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'one_shift_per_week', (SELECT count(*) FROM (SELECT document, week_start FROM asg GROUP BY 1, 2 HAVING count(*) > 1))""",
})

DETACH_CTES = """,
open_iv AS (
    SELECT document, kind, count(*) AS n FROM (
        SELECT document, deduction_name AS kind FROM grants
        UNION ALL
        SELECT DISTINCT d.document, k.name FROM v_ded d
        JOIN dkinds k ON k.k = lower(rtrim(d.deduction_name)) AND NOT k.is_mandatory
        JOIN roster r ON r.document = d.document AND r.hire_op_date <= d.op_date
        WHERE lower(trim(d.action)) = 'attach')
    GROUP BY document, kind),
req AS (SELECT DISTINCT * FROM v_ded WHERE lower(trim(action)) = 'detach'),
coded AS (
    SELECT q.*, k.name AS kind,
           CASE WHEN r.document IS NULL OR r.hire_op_date > q.op_date
                     OR (r.terminate_date IS NOT NULL AND r.terminate_date <= q.op_date) THEN 50001
                WHEN k.name IS NULL THEN 50008 ELSE 0 END AS code
    FROM req q LEFT JOIN dkinds k ON k.k = lower(rtrim(q.deduction_name))
    LEFT JOIN roster r ON r.document = q.document),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY document, kind, code = 0 ORDER BY op_date, feed_file, seq) AS rn
    FROM coded)
"""

_Q["deduction_detach_direct"] = "WITH " + DETACH_CTES.lstrip(",\n") + """
SELECT feed_file, seq, document, deduction_name, CAST(code AS INTEGER) AS code,
       CAST(CASE WHEN code = 0 AND rn = 1 THEN coalesce(o.n, 0) ELSE 0 END AS INTEGER) AS n_closed
FROM ranked LEFT JOIN open_iv o USING (document, kind)"""

# The lockout replay as a recursive walk over each account's logins in
# (ts, event_id) order, carrying the wrong-password times of the last 20
# minutes as a list.
LOGIN_CTES = """,
emp_acc AS (
    SELECT lower(rtrim(r.username)) AS k, r.username, r.hire_op_date, r.terminate_date,
           row_number() OVER (PARTITION BY lower(rtrim(r.username))
                              ORDER BY r.hire_op_date, r.hire_feed_file, r.hire_seq) AS rn
    FROM roster r),
accts AS (
    SELECT entry_key AS k, name AS account, CAST(NULL AS DATE) AS known_from, CAST(NULL AS DATE) AS inactive_from
    FROM catalog WHERE set_name = 'account'
    UNION ALL
    SELECT e.k, e.username, e.hire_op_date, (SELECT min(x.terminate_date) FROM emp_acc x WHERE x.k = e.k)
    FROM emp_acc e WHERE e.rn = 1 AND e.k NOT IN (SELECT entry_key FROM catalog WHERE set_name = 'account')),
acc_rows AS (
    SELECT l.event_id, l.ts, l.ip, lower(trim(l.action)) AS act, l.password_ok, a.k, a.account,
           coalesce(a.k IS NOT NULL AND (a.known_from IS NULL OR l.ts >= CAST(a.known_from AS TIMESTAMP))
                    AND (a.inactive_from IS NULL OR l.ts < CAST(a.inactive_from AS TIMESTAMP)), false) AS known
    FROM access_log l LEFT JOIN accts a ON a.k = lower(rtrim(l.username))),
login_seq AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts, event_id) AS rn
    FROM acc_rows WHERE act = 'login' AND known),
walk AS (
    SELECT k, rn, event_id, ts, account, 0 AS n,
           CASE WHEN password_ok = false THEN 50002 ELSE 0 END AS code,
           CASE WHEN password_ok = false THEN [ts] ELSE CAST([] AS TIMESTAMP[]) END AS fails
    FROM login_seq WHERE rn = 1
    UNION ALL
    SELECT s.k, s.rn, s.event_id, s.ts, s.account,
           len(list_filter(w.fails, lambda x: x >= s.ts - INTERVAL 20 MINUTE)),
           CASE WHEN len(list_filter(w.fails, lambda x: x >= s.ts - INTERVAL 20 MINUTE)) >= 5 THEN 50003
                WHEN s.password_ok = false THEN 50002 ELSE 0 END,
           CASE WHEN len(list_filter(w.fails, lambda x: x >= s.ts - INTERVAL 20 MINUTE)) < 5 AND s.password_ok = false
                THEN list_append(list_filter(w.fails, lambda x: x >= s.ts - INTERVAL 20 MINUTE), s.ts)
                ELSE list_filter(w.fails, lambda x: x >= s.ts - INTERVAL 20 MINUTE) END
    FROM walk w JOIN login_seq s ON s.k = w.k AND s.rn = w.rn + 1),
replay AS (
    SELECT event_id, ts, account, CAST(code AS INTEGER) AS code, CAST(n AS INTEGER) AS failures_in_window FROM walk
    UNION ALL
    SELECT event_id, ts, NULL, 50001, NULL FROM acc_rows WHERE act = 'login' AND NOT known)
"""

# Direct-hire codes as one walk over all requests in order, carrying the
# documents and names of the successful ones.
HIRE_CTES = """,
hire_req AS (
    SELECT *, row_number() OVER (ORDER BY op_date, feed_file, seq) AS rn FROM (
        SELECT DISTINCT feed_file, seq, op_date, document, rtrim(document) AS dk, lower(rtrim(name)) AS nk,
               coalesce(lower(rtrim(job_name)) IN (SELECT k FROM jobs), false) AS job_ok
        FROM hire_op)),
hire_walk AS (
    SELECT rn, feed_file, seq, document, CASE WHEN job_ok THEN 0 ELSE 50008 END AS code,
           CASE WHEN job_ok AND dk IS NOT NULL THEN [dk] ELSE CAST([] AS VARCHAR[]) END AS docs,
           CASE WHEN job_ok AND nk IS NOT NULL THEN [nk] ELSE CAST([] AS VARCHAR[]) END AS names
    FROM hire_req WHERE rn = 1
    UNION ALL
    SELECT s.rn, s.feed_file, s.seq, s.document, c.code,
           CASE WHEN c.code = 0 AND s.dk IS NOT NULL THEN list_append(w.docs, s.dk) ELSE w.docs END,
           CASE WHEN c.code = 0 AND s.nk IS NOT NULL THEN list_append(w.names, s.nk) ELSE w.names END
    FROM hire_walk w JOIN hire_req s ON s.rn = w.rn + 1,
    LATERAL (SELECT CASE WHEN s.dk IS NOT NULL AND list_contains(w.docs, s.dk) THEN 50004
                         WHEN s.nk IS NOT NULL AND list_contains(w.names, s.nk) THEN 50005
                         WHEN NOT s.job_ok THEN 50008 ELSE 0 END AS code) c)
"""

_HIRE_Q = {
    "hire_result_codes": "SELECT feed_file, seq, document, CAST(code AS INTEGER) AS code FROM hire_walk",
}

_LOGIN_Q = {
}



def _compose(sql: str) -> str:
    """Append a final statement to the shared CTE chain (its own WITH
    clause, if any, continues the chain)."""
    body = sql.lstrip()
    if body.upper().startswith("WITH "):
        return PAYROLL_CTES + ",\n" + body[5:]
    return PAYROLL_CTES + sql
_RECURSIVE_CHAIN = "WITH RECURSIVE" + PAYROLL_CTES.lstrip()[len("WITH"):]
