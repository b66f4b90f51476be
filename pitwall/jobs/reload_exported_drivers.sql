-- uses: result_drivers
SELECT * REPLACE (nullif(name, '') AS name, nullif(steam_id, '') AS steam_id, nullif(clan, '') AS clan,
    nullif(flag, '') AS flag, nullif(vehicle_name, '') AS vehicle_name, nullif(vehicle_guid, '') AS vehicle_guid)
FROM result_drivers
