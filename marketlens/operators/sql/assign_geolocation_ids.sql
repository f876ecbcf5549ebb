SELECT CAST(row_number() OVER (ORDER BY geolocation_zip_code_prefix NULLS FIRST, geolocation_lat NULLS FIRST,
                                        geolocation_lng NULLS FIRST, geolocation_city NULLS FIRST,
                                        geolocation_state NULLS FIRST) AS BIGINT) AS geolocation_id,
       geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation
