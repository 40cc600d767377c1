"""Column derivations on made-up rows with edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import hr, profiles, shop
from tests.helpers import write_tables

EMP_SCHEMA = (
    "employee_id bigint, first_name string, last_name string, email string, phone_number string, "
    "hire_date date, job_id bigint, salary double, manager_id bigint, department_id bigint"
)
ORDER_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)


def employees(spark, folder, rows):
    return write_tables(spark, folder, {"employees": spark.createDataFrame(rows, EMP_SCHEMA)})


def emp(i, first="Ana", last="Silva", email=None, phone=None, hire=None, salary=None):
    """A made-up employee row."""
    return (i, first, last, email, phone, hire, 1, salary, None, 10)


@pytest.mark.parametrize(
    "salary,expected",
    [(1412.00, "105.90"), (1412.01, "127.08"), (2666.68, "240.00"), (2666.69, "320.00"),
     (4000.03, "480.00"), (4000.04, "560.01"), (0.0, "0.00"), (None, None)],
)
def test_deduction_brackets(spark, scratch, salary, expected):
    folder = employees(spark, scratch, [emp(1, salary=salary, hire=dt.date(1999, 3, 7))])
    r = hr.employee_enrichment(spark, folder).collect()[0]
    assert r.desconto_inss == (None if expected is None else Decimal(expected))
    assert (r.ano_contratacao, r.mes_contratacao, r.dia_contratacao) == ("1999", "03", "07")
    assert r.nome == "Ana Silva"


def test_name_cleanup_keeps_unicode_forms(spark, scratch):
    decomposed = "José"  # made-up name with a combining accent
    folder = employees(spark, scratch, [emp(1, first="  maria da luz "), emp(2, first=decomposed),
                                        emp(3, first="\tTab")])
    got = {r.employee_id: r for r in hr.employees_name_cleanup(spark, folder).collect()}
    assert got[1].trimmed == "maria da luz" and got[1].title_name == "Maria Da Luz"
    assert got[1].upper_name == "MARIA DA LUZ" and got[1].name_length == 12
    assert got[2].name_length == 5
    assert got[3].trimmed == "\tTab"


def test_padding_phone_email_and_patterns(spark, scratch):
    # Made-up e-mail addresses and phone numbers.
    folder = employees(spark, scratch, [
        emp(1234567890123, last="A" * 30, email="x.y@corp.example", phone="(0551) 3098"),
        emp(7, last="Lee", email="no-at-sign", phone="766.319.4410"),
        emp(8, email="a@b@c", phone=None),
    ])
    pads = {r.employee_id: r for r in hr.employees_padded_ids(spark, folder).collect()}
    assert pads[7].id_text == "000000000007" and pads[7].surname_20 == "Lee" + "." * 17
    assert pads[1234567890123].id_text == "123456789012" and pads[1234567890123].surname_20 == "A" * 20
    mails = {r.employee_id: (r.local_part, r.domain) for r in hr.employees_email_domain(spark, folder).collect()}
    assert mails == {1234567890123: ("x.y", "corp.example"), 7: ("no-at-sign", None), 8: ("a", "b")}
    phones = {r.employee_id: (r.phone_digits, r.first_three) for r in hr.employees_phone_digits(spark, folder).collect()}
    assert phones == {1234567890123: ("05513098", ""), 7: ("7663194410", "766"), 8: (None, None)}
    assert [r.employee_id for r in hr.employees_phone_pattern(spark, folder).collect()] == [1234567890123]


def test_name_like_ignores_case_not_accents(spark, scratch):
    folder = employees(spark, scratch, [emp(1, first="ALEX"), emp(2, first="Alëx"), emp(3, last="Calexo")])
    assert sorted(r.employee_id for r in hr.employees_name_like(spark, folder).collect()) == [1, 3]


def _orders(spark, folder, rows):
    return write_tables(spark, folder, {"shop_orders": spark.createDataFrame(rows, ORDER_SCHEMA)})


def _order(oid, purchase, est=None, cust=None):
    return (oid, "c", "delivered", purchase, None, None, cust, est or purchase)


def test_date_shifts_and_bounds(spark, scratch):
    folder = _orders(spark, scratch, [
        _order("jan31", dt.datetime(2024, 1, 31, 23, 59)),
        _order("monday", dt.datetime(2023, 5, 1, 8, 0), est=dt.datetime(2023, 6, 1),
               cust=dt.datetime(2023, 4, 30, 22, 0)),
        _order("mid", dt.datetime(2023, 5, 1, 8, 0), est=dt.datetime(2023, 5, 17)),
    ])
    due = {r.order_id: r for r in shop.orders_due_dates(spark, folder).collect()}
    assert due["jan31"].plus_one_month == dt.date(2024, 2, 29)
    assert due["monday"].next_monday == dt.date(2023, 5, 8)
    assert due["monday"].minus_7_days == dt.date(2023, 4, 24)
    lead = {r.order_id: r for r in shop.orders_delivery_lead_time(spark, folder).collect()}
    assert lead["monday"].lead_days == -1 and lead["jan31"].lead_days is None
    # Same day of month: whole months, the time of day is ignored.
    assert lead["monday"].months_to_estimate == 1.0
    assert lead["mid"].months_to_estimate == pytest.approx(round((16 - 8 / 24) / 31, 8), abs=1e-9)
    bounds = {r.order_id: r for r in shop.orders_month_bounds(spark, folder).collect()}
    assert bounds["jan31"].month_end == dt.date(2024, 1, 31) and bounds["jan31"].year_start == dt.date(2024, 1, 1)
    parts = {r.order_id: r for r in shop.orders_calendar_parts(spark, folder).collect()}
    assert parts["monday"].day_of_week == 2 and parts["jan31"].iso_week == 5


def test_payment_rounding_half_away_from_zero(spark, scratch):
    pays = spark.createDataFrame(
        [("o", 1, "credit_card", 1, 12.25), ("o", 2, "voucher", 0, -1.25), ("o", 3, "voucher", 2, 0.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    folder = write_tables(spark, scratch, {"payments": pays})
    got = {r.payment_sequential: r for r in shop.payments_rounding(spark, folder).collect()}
    assert (got[1].value_round_1, got[1].value_floor, got[1].value_ceil) == (12.3, 12, 13)
    assert (got[2].value_round_1, got[2].value_floor, got[2].value_ceil) == (-1.3, -2, -1)
    logs = {r.payment_sequential: r for r in shop.payments_log_scale(spark, folder).collect()}
    assert logs[3].value_ln is None and logs[3].value_log10 is None and logs[3].installments_exp > 7.38
    cast = {r.sequencia: r for r in shop.payments_cast_alias(spark, folder).collect()}
    assert cast[1].valor == Decimal("12.25") and cast[2].parcelas == "0"


PROFILE_SCHEMA = (
    "profile_id bigint, name string, skills array<string>, occupations array<string>, "
    "home_state string, current_state string, sex string"
)


def test_profile_lists(spark, scratch):
    # Made-up people.
    rows = [
        (1, "Ana,,Faria", ["sql", "SQL", "python", "sql"], ["sql", "dev"], "Pará", None, "f"),
        (2, "Bo,Li", [], ["x"], None, None, None),
        (3, "Cy,D,E", None, ["y"], "A", "B", "M"),
        (4, "Di,E,F", ["spark", None], None, "A", "A", "X"),
    ]
    folder = write_tables(spark, scratch, {"profiles": spark.createDataFrame(rows, PROFILE_SCHEMA)})
    search = {r.profile_id: (r.has_skill, r.shares_any) for r in profiles.profiles_skill_search(spark, folder).collect()}
    assert search == {1: (True, True), 2: (False, False), 3: (None, None), 4: (None, True)}
    sets = {r.profile_id: r for r in profiles.profiles_skill_sets(spark, folder).collect()}
    assert sets[1].skills_distinct == ["sql", "SQL", "python"] and sets[1].common == ["sql"]
    assert sets[1].skills_only == ["SQL", "python"] and sets[1].all_distinct == ["sql", "SQL", "python", "dev"]
    assert sets[3].skills_distinct is None and sets[4].common is None
    text = {r.profile_id: r for r in profiles.profiles_skill_text(spark, folder).collect()}
    assert text[1].skills_removed == ["SQL", "python"] and text[2].skills_text == ""
    assert text[4].skills_text == "spark" and text[3].skills_text is None
    order = {r.profile_id: r for r in profiles.profiles_skill_order(spark, folder).collect()}
    assert order[1].skills_asc == ["SQL", "python", "sql", "sql"] and order[1].max_skill == "sql"
    assert order[4].skills_asc == [None, "spark"] and order[4].skills_desc == ["spark", None]
    assert order[2].max_skill is None
    arrays = {r.profile_id: r for r in profiles.profiles_state_array(spark, folder).collect()}
    assert arrays[1].states == ["Pará", None] and arrays[1].item_count == 6
    assert arrays[3].all_items is None and arrays[3].item_count is None
    tokens = {r.profile_id: r for r in profiles.profiles_name_tokens(spark, folder).collect()}
    assert tokens[1].name_parts == ["Ana", "", "Faria"] and tokens[2].third_part is None
    assert profiles.profiles_skill_explode(spark, folder).count() == 6
    filled = {r.profile_id: r for r in profiles.profiles_fill_nulls(spark, folder).collect()}
    assert filled[2].sex == "unknown" and filled[3].skills is None
    assert [r.profile_id for r in profiles.profiles_drop_nulls(spark, folder).collect()] == []
    assert {r.profile_id: r.sex for r in profiles.profiles_replace_values(spark, folder).collect()}[1] == "F"
