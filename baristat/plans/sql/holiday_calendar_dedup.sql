WITH cal AS (
    SELECT holiday_date, min(bank_holiday) AS bank_holiday
    FROM holiday_calendar GROUP BY holiday_date
)
SELECT * FROM cal
