WITH unpadded AS (
    SELECT DISTINCT dataset, [rtrim(x, ' ') FOR x IN f] AS f FROM records WHERE starts_with(dataset, 'hcris_')
), cells AS (
    SELECT f[1] AS report, f[2] || '/' || f[3] || '/' || f[4] AS place,
           CASE WHEN dataset = 'hcris_alpha' THEN f[5] END AS text,
           CASE WHEN dataset = 'hcris_nmrc' THEN number_text(f[5])::DOUBLE END AS amount
    FROM unpadded
)
SELECT f[1] AS rpt_rec_num, f[3] AS cms_id, f[4] AS npi, f[2] AS ownership_code,
       coalesce((
           ['voluntary nonprofit-' || x FOR x IN ['church', 'other']]
           || ['proprietary-' || x FOR x IN ['individual', 'corporation', 'partnership', 'other']]
           || ['governmental-' || x
               FOR x IN ['federal', 'city-county', 'county', 'state', 'hospital district', 'city', 'other']]
       )[list_position(generate_series(1, 13)::VARCHAR[], f[2])], 'unknown') AS ownership_type,
       max(text) FILTER (place = 'S200001/00300/00100') AS hospital_name,
       max(text) FILTER (place = 'S200001/00100/00100') AS street_address,
       max(text) FILTER (place = 'S200001/00200/00100') AS city,
       max(text) FILTER (place = 'S200001/00200/00200') AS state,
       max(text) FILTER (place = 'S200001/00200/00300') AS zip,
       max(amount) FILTER (place = 'S300001/01400/00200') AS hosp_bed_count,
       max(amount) FILTER (place = 'S300001/03200/00200') AS ld_bed_count,
       coalesce(hosp_bed_count, 0) + coalesce(ld_bed_count, 0) AS total_bed_count,
       max(amount) FILTER (place = 'S300001/01400/00900') AS resident_count,
       max(amount) FILTER (place = 'G300000/00200/00100') AS total_revenue,
       max(amount) FILTER (place = 'G300000/00300/00100') AS net_revenue
FROM unpadded
LEFT JOIN cells ON report = f[1]
WHERE dataset = 'hcris_rpt'
GROUP BY f
