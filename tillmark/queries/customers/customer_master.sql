SELECT * EXCLUDE (scope) FROM scoped_masters WHERE scope = 'history'
