SELECT source, max(execution_date) AS last_run,
       floor((epoch(TIMESTAMPTZ '2024-12-31 05:00:00+00') - epoch(last_run)) / 86400)::INT AS age_days,
       coalesce(age_days > 5, true) AS stale
FROM unnest(['fda_ndc', 'fda_unfinished', 'fda_excluded', 'rxnorm', 'rxclass', 'rxnorm_historical']) watched (source)
LEFT JOIN source_runs USING (source)
GROUP BY source
