WITH RECURSIVE settings AS (
    SELECT wanted AS period, target, param, choices,
        row_number() OVER (PARTITION BY wanted, target ORDER BY setting_id) AS step,
        count(*) OVER (PARTITION BY wanted, target) AS steps
    FROM (SELECT *, unnest(['15m', '1h', '4h', '8h']) AS wanted FROM search_spaces) s
    WHERE s.period = wanted OR (s.period IS NULL AND NOT EXISTS (
        SELECT 1 FROM search_spaces own WHERE own.target = s.target AND own.period = s.wanted
    ))
), choices AS (
    SELECT *, unnest(choices) AS choice, unnest(range(len(choices))) AS choice_no FROM settings
), picks AS (
    SELECT period, target, step, steps, choice_no AS number, map([param], [choice]) AS chosen
    FROM choices
    WHERE step = 1
    UNION ALL
    SELECT c.period, c.target, c.step, c.steps, number * len(c.choices) + choice_no,
        map_concat(chosen, map([param], [choice]))
    FROM picks p
    JOIN choices c ON c.period = p.period AND c.target = p.target AND c.step = p.step + 1
)
SELECT period, target, (number + 1)::INT AS candidate_no,
    chosen['n_estimators']::INT AS n_estimators,
    chosen['max_depth']::INT AS max_depth,
    chosen['learning_rate']::DOUBLE AS learning_rate,
    chosen['subsample']::DOUBLE AS subsample,
    chosen['colsample_bytree']::DOUBLE AS colsample_bytree,
    chosen['min_child_weight']::INT AS min_child_weight,
    chosen['reg_lambda']::DOUBLE AS reg_lambda,
    chosen['reg_alpha']::DOUBLE AS reg_alpha,
    chosen['objective']::VARCHAR AS objective
FROM picks
WHERE step = steps
