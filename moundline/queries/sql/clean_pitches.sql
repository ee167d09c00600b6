-- The source pitches with NaN as null.
SELECT * REPLACE (
    if(isnan(release_speed), NULL, release_speed) AS release_speed,
    if(isnan(release_spin_rate), NULL, release_spin_rate) AS release_spin_rate,
    if(isnan(pfx_x), NULL, pfx_x) AS pfx_x,
    if(isnan(pfx_z), NULL, pfx_z) AS pfx_z,
    if(isnan(plate_x), NULL, plate_x) AS plate_x,
    if(isnan(plate_z), NULL, plate_z) AS plate_z,
    if(isnan(sz_bot), NULL, sz_bot) AS sz_bot,
    if(isnan(sz_top), NULL, sz_top) AS sz_top,
    if(isnan(launch_speed), NULL, launch_speed) AS launch_speed,
    if(isnan(launch_angle), NULL, launch_angle) AS launch_angle,
    if(isnan(estimated_ba_using_speedangle), NULL, estimated_ba_using_speedangle)
        AS estimated_ba_using_speedangle,
    if(isnan(estimated_woba_using_speedangle), NULL, estimated_woba_using_speedangle)
        AS estimated_woba_using_speedangle,
    if(isnan(woba_value), NULL, woba_value) AS woba_value,
    if(isnan(release_extension), NULL, release_extension) AS release_extension,
    if(isnan(spin_axis), NULL, spin_axis) AS spin_axis)
FROM source_pitches
