SELECT activity_nr, greatest(date_trunc('month', load_dt)::DATE, DATE '2019-01-01') AS load_month,
       address, lon, lat
FROM geocode_inspections JOIN current_inspection USING (activity_nr)
