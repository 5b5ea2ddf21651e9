WITH profiles AS $profiles_of_both_roles
SELECT * FROM profiles
EXCEPT
SELECT * FROM profiles WHERE COLUMNS(*) IS NOT NULL
