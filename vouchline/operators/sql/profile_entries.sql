-- Each active row twice, as its referrer and as its applicant see it. "position" orders the entries of a profile.
WITH shown AS (
    SELECT side.*,
           row_number() OVER (ORDER BY created_at_utc, applicant_email, applicant_id, p) AS position,
           state = 'clear' AS is_blank,
           if(version = 'v1', '', '''''') AS blank_time,
           '''' || if(version = 'v1', strftime(dateline_dttm, '%d/%m/%Y'),
                                      strftime(dateline_dttm, '%Y-%m-%d %H:%M:%S')) || '''' AS dateline,
           '''' || if(version = 'v1', strftime(updated_at_local, '%d/%m/%Y %I:%M'),
                                      strftime(updated_at_local, '%Y-%m-%d %H:%M:%S')) || '''' AS updated,
           p.*
    FROM participants p, run, LATERAL (
        VALUES ('referrer', p.godfather_id, p.applicant_fullname, p.applicant_email),
               ('applicant', p.applicant_id, p.godfather_fullname, p.applicant_code)
    ) side(profile_role, external_id, name, email)
    WHERE state <> 'obsolete'
)
SELECT profile_role, external_id, position,
       if(is_blank, '', name) AS name,
       if(is_blank, '', email) AS email,
       if(is_blank, blank_time, dateline) AS dateline,
       if(is_blank, '', conditions_required_do::VARCHAR) AS required_do,
       if(is_blank, '', state) AS state,
       if(is_blank, '', do_num::VARCHAR) AS actual_do,
       if(is_blank, blank_time, updated) AS updated_at_local,
       if(is_blank, '', conditions_week_num::VARCHAR) AS conditions_week_num,
       if(is_blank, '', conditions_amount_granted_godfather::VARCHAR) AS conditions_godfather_amount,
       if(is_blank, '', conditions_amount_granted_applicant::VARCHAR) AS conditions_applicant_amount
FROM shown
