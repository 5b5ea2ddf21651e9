SELECT d.id_driver AS applicant_id,
       lower(trim(u.ds_email, ' ')) AS applicant_email,
       lower(trim(a.ds_driver_invitation_code, ' ')) AS applicant_code,
       d.ds_name || ' ' || d.ds_surname AS applicant_fullname,
       f.tm_start_local_at AS first_do_local_dttm,
       t.id_journey AS first_do_journey_id,
       t.dt_start_local_at,
       t.tm_loaded_utc_at,
       (SELECT as_of::DATE FROM run) - t.dt_start_local_at AS days_ago,
       r.id_region AS first_do_region_id,
       r.ds_time_zone AS timezone,
       g.id_agency AS first_do_agency_id
FROM first_trips f
JOIN trips t USING (sk_journey)
JOIN agencies g ON g.sk_agency = t.fk_agency_id
JOIN regions r ON r.sk_region = t.fk_region_id
JOIN drivers d ON d.sk_driver = f.fk_driver_id
JOIN users u ON u.id_user = d.id_driver
JOIN applications a ON a.sk_applicantdetail = d.fk_applicant_id
