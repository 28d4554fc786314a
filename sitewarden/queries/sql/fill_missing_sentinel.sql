SELECT coalesce(COLUMNS(* EXCLUDE (load_dt))::VARCHAR, '-1'),
       strftime(load_dt, '%Y-%m-%d %H:%M:%S') AS load_dt
FROM inspection
