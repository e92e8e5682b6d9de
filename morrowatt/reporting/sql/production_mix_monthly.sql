-- Energy by source, renewable share and carbon intensity per zone and local month.
-- uses: hourly_means
SELECT zone_id, strftime(hour_utc AT TIME ZONE 'Europe/Paris', '%Y-%m') AS month, count(*) AS hours,
       sum(nuclear_mw) AS nuclear_mwh, sum(wind_mw) AS wind_mwh, sum(solar_mw) AS solar_mwh, sum(hydro_mw) AS hydro_mwh,
       sum(gas_mw) AS gas_mwh, sum(coal_oil_mw) AS coal_oil_mwh, sum(bioenergy_mw) AS bioenergy_mwh,
       (wind_mwh + solar_mwh + hydro_mwh + bioenergy_mwh) / nullif(sum(production), 0) AS renewable_share,
       sum(intensity * production) / nullif(sum(production) FILTER (intensity IS NOT NULL), 0) AS co2_g_per_kwh
FROM (
    SELECT *, co2_g_per_kwh AS intensity,
           nuclear_mw + wind_mw + solar_mw + hydro_mw + gas_mw + coal_oil_mw + bioenergy_mw AS production
    FROM hourly_means
)
WHERE production IS NOT NULL
GROUP BY 1, 2
