SELECT * EXCLUDE profile_role FROM $profiles_of_both_roles WHERE profile_role = 'applicant'
