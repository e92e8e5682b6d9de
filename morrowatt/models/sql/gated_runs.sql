-- Every recorded run with its gate result.
SELECT *, holdout.model.mape AS model_mape, holdout.naive_last_week.mape AS naive_mape,
       concat_ws(',', CASE WHEN model_mape IS NULL OR model_mape > 6 THEN 'mape_too_high' END,
                      CASE WHEN model_mape > 0.75 * naive_mape THEN 'gain_too_small' END) AS reasons,
       reasons = '' AS passed
FROM model_runs
