SELECT DISTINCT *,
    make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on,
    strftime(make_timestamp(epoch_us(submitted_at)), '%Y-%m') AS month_id,
    if(renda_mensal > 0, renda_mensal, NULL) AS stated_income
FROM credit_requests
