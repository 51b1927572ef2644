WITH readings AS (
  SELECT site_code, lower(regexp_replace(device_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS device_code, CAST(round(CAST(avg(oldpeak) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS x
  FROM exam_readings WHERE device_code IS NOT NULL AND oldpeak IS NOT NULL GROUP BY site_code, lower(regexp_replace(device_code, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), record_id
), devices AS (SELECT DISTINCT site_code, device_code FROM readings), m AS (
  SELECT d.site_code, d.device_code,
    count(*) FILTER (WHERE r.device_code <> d.device_code) AS n0, count(*) FILTER (WHERE r.device_code = d.device_code) AS n1,
    avg(x) FILTER (WHERE r.device_code <> d.device_code) AS m0, avg(x) FILTER (WHERE r.device_code = d.device_code) AS m1,
    coalesce(var_samp(x) FILTER (WHERE r.device_code <> d.device_code), 0) AS v0, coalesce(var_samp(x) FILTER (WHERE r.device_code = d.device_code), 0) AS v1
  FROM devices d JOIN readings r USING (site_code) GROUP BY d.site_code, d.device_code
), s AS (
  SELECT *, n0 + n1 - 2 AS nu, CASE WHEN n0 + n1 > 2 THEN ((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2) END AS s2 FROM m
), tt AS (
  SELECT *, CASE WHEN n0 > 0 AND n1 > 0 AND nu > 0 AND s2 > 1e-12 THEN (m0 - m1) / sqrt(s2 * (1.0 / n0 + 1.0 / n1)) END AS t FROM s
), pp AS (SELECT *, CASE WHEN t IS NULL THEN NULL WHEN t = 0 THEN 1.0 ELSE greatest(0.0, least(1.0, 1 - list_sum(list_transform(range(5000), lambda k: exp(lgamma(nu / 2.0 + k + 0.5) - lgamma(k + 1.5) - lgamma(nu / 2.0) + (k + 0.5) * ln(t * t / (nu + t * t)) + (nu / 2.0) * ln(1 - t * t / (nu + t * t))))))) END AS p FROM tt)
SELECT site_code, device_code, n1 AS records, n0 AS other_records, CAST(round(CAST(m1 - m0 AS DECIMAL(38, 9)), 6) AS DOUBLE) AS mean_difference,
  CAST(round(CAST(t AS DECIMAL(38, 9)), 6) AS DOUBLE) AS t_statistic, CAST(round(CAST(p AS DECIMAL(38, 9)), 6) AS DOUBLE) AS p_value,
  CASE WHEN p < 0.05 THEN 'Yes' ELSE 'No' END AS significant FROM pp
