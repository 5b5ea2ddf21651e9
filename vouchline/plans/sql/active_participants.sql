SELECT * FROM participants WHERE state <> 'obsolete'
